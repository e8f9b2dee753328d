"""Market basket queries that run directly on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.baskets.affinity import affinity_groups
from orderflow.baskets.itemsets import frequent_sets
from orderflow.baskets.pairs import basket_members
from orderflow.operators.orders import current_orders
from orderflow.sources.raw import RawTables


def frequent_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return itemsets of two to four products found in at least five and at least 0.01% of completed orders."""
    return frequent_sets(_load_basket_members(spark, source_dir))


def product_affinity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product sold with its co-purchase affinity group."""
    return affinity_groups(_load_basket_members(spark, source_dir))


def _load_basket_members(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables.read(spark, source_dir)
    return basket_members(current_orders(raw.order_events), raw.order_items)
