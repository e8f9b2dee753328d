"""Entry points that run the audits and checks on a folder of source tables.

Checks of stored models build those models first, in the warehouse at ``target`` or in a new
warehouse in the shared folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderflow.defaults import REPORT_MONTH
from orderflow.operators.lines import priced_lines
from orderflow.operators.orders import current_orders, with_naive_delete_status
from orderflow.operators.relational import lookup_join, union_with_labels
from orderflow.plans.steps import write_fact, write_fact_from_raw, write_silver
from orderflow.quality import events, gate, lines, models, tables
from orderflow.reports.estimates import column_profile
from orderflow.reports.revenue import filter_in_scope
from orderflow.sources.raw import RawTables, read_source
from orderflow.sources.schemas import SOURCE_KEYS
from orderflow.sources.warehouse import Warehouse


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each source table, as a first check after a load."""
    return tables.for_each_table(
        RawTables.read(spark, folder).by_name(), tables.row_count
    )


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, null and approximate distinct counts for every source column."""
    return tables.for_each_table(
        RawTables.read(spark, folder).by_name(), column_profile
    )


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate keys in each source table, with their row and distinct version counts."""
    sources = RawTables.read(spark, folder).by_name()
    duplicates = {
        name: tables.find_duplicate_keys(sources[name], keys)
        for name, keys in SOURCE_KEYS.items()
    }
    return union_with_labels(duplicates, "table_name")


def status_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw order status with its normalized value."""
    return events.status_variants(read_source(spark, folder, "order_events"))


def timestamp_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per timestamp format, including those that match no format."""
    return events.timestamp_formats(read_source(spark, folder, "order_events"))


def parse_fallback_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orders each month would lose if only the standard timestamp format were parsed."""
    return events.parse_fallback_impact(read_source(spark, folder, "order_events"))


def sequence_time_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return events timestamped earlier than the previous event in their order's sequence."""
    return events.sequence_time_conflicts(read_source(spark, folder, "order_events"))


def sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gaps in each order's sequence numbers, which indicate lost or late-arriving events."""
    return events.sequence_gaps(read_source(spark, folder, "order_events"))


def stale_delete_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return deleted orders whose delete event still carries an active status."""
    return events.stale_deletes(
        current_orders(read_source(spark, folder, "order_events"))
    )


def check_one_create(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that do not have exactly one create event, at sequence 1."""
    return events.check_create_events(
        read_source(spark, folder, "order_events")
    ).filter(col("violation").isNotNull())


def check_deleted_not_completed(spark: SparkSession, folder: str) -> DataFrame:
    """Run the delete check on the order model, which must pass, and on the naive model, which should fail."""
    orders = current_orders(read_source(spark, folder, "order_events"))
    order_models = {"current": orders, "trusting": with_naive_delete_status(orders)}
    return union_with_labels(
        {name: models.check_deletes(model) for name, model in order_models.items()},
        "model",
    )


def orphan_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw lines whose product is not in the catalog."""
    raw = RawTables.read(spark, folder)
    return tables.find_orphans(raw.order_items, raw.products, "product_id")


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw lines whose order is missing from the change log, and therefore from every report."""
    raw = RawTables.read(spark, folder)
    return tables.find_orphans(raw.order_items, raw.order_events, "order_id")


def orphan_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Return current orders with a null or unknown store, whose revenue cannot be attributed to a tenant."""
    raw = RawTables.read(spark, folder)
    orders = current_orders(raw.order_events).select(
        "order_id", "store_id", "current_status", "create_month"
    )
    return lookup_join(orders, raw.stores, "store_id", "left_anti")


def dirty_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of raw lines affected by each data quality issue."""
    return lines.dirty_value_profile(read_source(spark, folder, "order_items"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each line dropped by deduplication to the line that is retained."""
    return lines.duplicate_groups(read_source(spark, folder, "order_items"))


def repeated_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products on multiple distinct lines of an order. Deduplication keeps these lines by design."""
    return priced_lines(
        read_source(spark, folder, "order_items"), per_order=lines.repeated_products
    )


def full_row_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw lines that are duplicated across all columns, including the id."""
    return tables.full_row_duplicates(read_source(spark, folder, "order_items"))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean lines whose price is more than three times above or below the product median."""
    return lines.price_outliers(read_source(spark, folder, "order_items"))


def check_discount_flagged(
    spark: SparkSession,
    folder: str,
    month: date = REPORT_MONTH,
    target: str | None = None,
) -> DataFrame:
    """Summarize reported revenue with an imputed discount per store, and count lines the fact table fails to flag."""
    raw = RawTables.read(spark, folder)
    fact = write_fact_from_raw(Warehouse(spark, target), raw)
    return models.imputed_discounts(filter_in_scope(fact, month), raw.order_items)


def reconcile_counts(
    spark: SparkSession,
    folder: str,
    month: date = REPORT_MONTH,
    target: str | None = None,
) -> DataFrame:
    """Reconcile five counts from the stored models against the same counts computed from the raw tables."""
    warehouse = Warehouse(spark, target)
    raw = RawTables.read(spark, folder)
    write_silver(warehouse, raw)
    return gate.run_reconciliation(warehouse, raw, month).results


def quality_gate(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Run the quality gate on the sources and stored models, returning one row per check."""
    warehouse = Warehouse(spark, target)
    raw = RawTables.read(spark, folder)
    write_fact(warehouse, *write_silver(warehouse, raw), raw)
    return gate.run_quality_gate(warehouse, raw).results
