"""Jobs that build warehouse tables from a folder of source tables and return the data they wrote.

Each job uses the warehouse at ``target``, or a new one in the shared folder. Incremental jobs first
bootstrap their state if the warehouse has none, and write new source events to a log partitioned by
ingestion date. They then read from that log, pruning partitions before their watermark.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.defaults import CLOSING_WATERMARK, REPORT_MONTH
from orderflow.operators.catalog import deduplicate_products
from orderflow.operators.lines import LINE_COLUMNS
from orderflow.operators.orders import COMPLETED, ORDER_COLUMNS
from orderflow.operators.relational import first_n_rows
from orderflow.plans import incremental, monthly, steps
from orderflow.session import materialize, run_concurrently
from orderflow.sources.event_log import (
    read_days_from_watermark,
    file_by_day,
    read_watermark,
)
from orderflow.sources.layers import CATALOG, FACT, LINES, ORDERS, ORDERS_WATERMARK
from orderflow.sources.raw import RawTables, read_source
from orderflow.sources.validation import accepted_rows, validate_lines
from orderflow.sources.warehouse import Warehouse


def current_orders(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Collapse the change log into one row per order, then validate and write the result."""
    events = read_source(spark, folder, "order_events")
    return steps.store_orders(Warehouse(spark, target), events).select(*ORDER_COLUMNS)


def clean_order_items(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Clean, deduplicate and write the order lines, and log the duplicates and unparseable prices."""
    raw = RawTables.read(spark, folder)
    lines = steps.store_lines(Warehouse(spark, target), raw.order_items, raw.products)
    steps.summarize_lines(raw.order_items, lines)
    return lines.select(*LINE_COLUMNS)


def sorted_items_preview(
    spark: SparkSession, folder: str, count: int = 10, target: str | None = None
) -> DataFrame:
    """Write the cleaned lines sorted by order and line, and return the first ``count`` rows."""
    raw = RawTables.read(spark, folder)
    lines = steps.store_lines(
        Warehouse(spark, target), raw.order_items, raw.products, sort=True
    )
    return first_n_rows(lines.select(*LINE_COLUMNS), steps.LINE_SORT_COLUMNS, count)


def strict_price_load(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the cleaned lines only if every price parses. Return the malformed prices (empty on success)."""
    raw = RawTables.read(spark, folder)
    return steps.write_lines_strict(
        Warehouse(spark, target), raw.order_items, raw.products
    ).malformed


def revenue_per_store(
    spark: SparkSession,
    folder: str,
    month: date = REPORT_MONTH,
    status: str = COMPLETED,
    target: str | None = None,
) -> DataFrame:
    """Write both silver models, then the net revenue per store for orders with ``status`` created in ``month``."""
    warehouse = Warehouse(spark, target)
    steps.write_silver(warehouse, RawTables.read(spark, folder))
    return monthly.store_revenue_report(warehouse, month, status)


def top_category_per_store(
    spark: SparkSession,
    folder: str,
    month: date = REPORT_MONTH,
    status: str = COMPLETED,
    target: str | None = None,
) -> DataFrame:
    """Write both silver models, then each store's top category for ``month``, including ties."""
    warehouse = Warehouse(spark, target)
    steps.write_silver(warehouse, RawTables.read(spark, folder))
    return monthly.store_category_report(warehouse, month, status)


def fct_order_revenue(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the fact table, partitioned by create month."""
    return steps.write_fact_from_raw(
        Warehouse(spark, target), RawTables.read(spark, folder)
    )


def upsert_current_orders(
    spark: SparkSession,
    folder: str,
    watermark: datetime = CLOSING_WATERMARK,
    target: str | None = None,
) -> DataFrame:
    """Upsert the events after ``watermark`` into the orders stored up to it, and label each order with its outcome."""
    warehouse = Warehouse(spark, target)
    run = _upsert_from_watermark(warehouse, folder, watermark)
    return incremental.with_upsert_outcomes(warehouse.read(ORDERS), run)


def apply_late_events(
    spark: SparkSession,
    folder: str,
    watermark: datetime = CLOSING_WATERMARK,
    target: str | None = None,
) -> DataFrame:
    """Upsert the events after ``watermark``, and return their effects on existing orders."""
    return incremental.late_event_effects(
        _upsert_from_watermark(Warehouse(spark, target), folder, watermark)
    )


def incremental_catch_up(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Process the log from the stored watermark, one ingestion month per run, and return the run log."""
    warehouse = Warehouse(spark, target)
    file_by_day(
        warehouse,
        read_source(spark, folder, "order_events"),
        read_watermark(warehouse, ORDERS_WATERMARK),
    )
    return incremental.process_backlog(
        warehouse, read_days_from_watermark(warehouse, ORDERS_WATERMARK)
    )


def _upsert_from_watermark(
    warehouse: Warehouse, folder: str, watermark: datetime
) -> incremental.OrderRun:
    events = read_source(warehouse.spark, folder, "order_events")
    since = (
        read_watermark(warehouse, ORDERS_WATERMARK)
        if warehouse.has(ORDERS)
        else watermark
    )
    setup_tasks = [partial(file_by_day, warehouse, events, since)]
    if not warehouse.has(ORDERS):
        setup_tasks.append(
            partial(steps.store_orders, warehouse, events, until=watermark)
        )
    with warehouse.transaction():
        run_concurrently(warehouse.spark, *setup_tasks)
    return incremental.upsert_new_events(
        warehouse, read_days_from_watermark(warehouse, ORDERS_WATERMARK)
    )
