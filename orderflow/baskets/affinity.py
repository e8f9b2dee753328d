"""Product affinity groups based on co-purchases, complementing the catalog's categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, greatest, lit

from orderflow.baskets.pairs import count_baskets_per_product, product_pairs
from orderflow.operators.components import connected_components
from orderflow.operators.relational import lookup_join
from orderflow.session import materialize


def affinity_groups(
    basket_items: DataFrame, min_shared_baskets: int = 3, min_percent: int = 10
) -> DataFrame:
    """Assign each purchased product to an affinity group, identified by the group's minimum product ID.

    Two products have an edge if they co-occur in at least ``min_shared_baskets`` baskets and in at least
    ``min_percent`` percent of each product's baskets. Groups are the connected components of that graph.
    """
    percent_threshold = ceil(
        col("basket_count").cast("decimal(20)") * min_percent / 100
    ).cast("bigint")
    edges = product_pairs(
        basket_items, greatest(lit(min_shared_baskets), percent_threshold)
    ).counts.select("first", "second")
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "product_id"),
        "linked-products",
    )
    groups = components.groupBy("component").agg(
        F.min("product_id").alias("group_id"), count("*").alias("group_size")
    )
    return (
        count_baskets_per_product(basket_items)
        .join(lookup_join(components, groups, "component"), "product_id", "left")
        .select(
            "product_id",
            coalesce("group_id", "product_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            "basket_count",
        )
    )
