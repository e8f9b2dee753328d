"""CLI commands. Each function's name, parameters and docstring define its command name, options and help text."""

from __future__ import annotations

import importlib
import inspect
import sys
from collections.abc import Callable, Sequence
from csv import writer
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from orderflow.operators.lines import LINE_COLUMNS, is_flagged, priced_lines
from orderflow.operators.orders import COMPLETED, DELETED, ORDER_COLUMNS
from orderflow.plans import delivery, gold, incremental, layered, monthly, steps
from orderflow.quality import gate
from orderflow.quality.models import QualityError
from orderflow.reports import revenue
from orderflow.sources.deliveries import Deliveries
from orderflow.sources.event_log import (
    append_by_order,
    read_days_from_watermark,
    order_history,
    read_log,
)
from orderflow.sources.layers import BRONZE, FACT, LINES, ORDERS, ORDERS_WATERMARK
from orderflow.sources.raw import RawTables, read_bronze, read_source
from orderflow.sources.validation import infer_types
from orderflow.sources.warehouse import Warehouse, WarehouseError
from orderflow.streaming import landing as landing_stream
from orderflow.streaming import models as model_streams
from orderflow.streaming import monitoring as feed_streams
from orderflow.streaming import revenue as revenue_streams
from orderflow.streaming.runner import Pace

_QUERY_PACKAGES = (
    "baskets",
    "learning",
    "operators",
    "plans",
    "quality",
    "reports",
    "sources",
)


def build(warehouse: Warehouse, source: str, csv: bool = False) -> None:
    """Build the bronze, silver and gold layers from the source tables, or resume an interrupted build."""
    spark = warehouse.spark
    layered.build_layers(
        warehouse,
        RawTables.from_csv(spark, source) if csv else RawTables.read(spark, source),
    )
    _print_tsv(layered.inventory(warehouse))


def run_month(
    warehouse: Warehouse,
    source: str,
    month: date,
    status: str = COMPLETED,
    replace: bool = False,
) -> None:
    """Load the four CSV exports, then write the models and both store reports for one month."""
    result = monthly.run_month(warehouse, source, month, status, replace)
    _print_tsv(result.reports.orderBy("store_id", "category"))


def deleted_orders(warehouse: Warehouse) -> None:
    """List the stored orders whose latest event is a delete."""
    _print_tsv(
        warehouse.read(ORDERS)
        .filter(col("current_status") == DELETED)
        .select(*ORDER_COLUMNS)
        .orderBy("order_id")
    )


def flagged_lines(warehouse: Warehouse) -> None:
    """List the stored order lines with an unknown product, a zero quantity, or a zero or negative price."""
    _print_tsv(
        warehouse.read(LINES)
        .filter(is_flagged())
        .select(*LINE_COLUMNS)
        .orderBy(*steps.LINE_SORT_COLUMNS)
    )


def inspect_deliveries(spark: SparkSession, landing: str) -> None:
    """Show the inferred schemas of the files in a landing directory without loading them."""
    group_columns = ["feed", "position", "column_name", "inferred_type"]
    grouped_files = infer_types(Deliveries.from_folder(spark, landing)).groupBy(
        *group_columns
    )
    _print_tsv(
        grouped_files.agg(
            count("*").alias("files"), F.min("file_name").alias("example")
        ).orderBy(*group_columns)
    )


def load_deliveries(warehouse: Warehouse, landing: str) -> None:
    """Load new CSV files from a landing directory into the bronze, silver and gold layers."""
    delivery.refresh_from_landing(warehouse, landing)


def load_lines_strictly(warehouse: Warehouse, source: str) -> None:
    """Write the cleaned order lines, or fail without publishing if any price is malformed."""
    raw = RawTables.read(warehouse.spark, source)
    result = steps.write_lines_strict(warehouse, raw.order_items, raw.products)
    if not result.published:
        _print_tsv(result.malformed)
        raise QualityError("the lines have malformed prices")


def catch_up(warehouse: Warehouse, events: str) -> None:
    """Upsert events after the stored watermark into the current orders table, one ingestion month per batch."""
    if warehouse.has(FACT):
        raise WarehouseError("this would leave the fact table behind; use refresh")
    _print_tsv(
        incremental.process_backlog(
            warehouse, _read_new_events(warehouse, events)
        ).orderBy("mark", ascending=False)
    )


def file_by_order(warehouse: Warehouse, events: str, buckets: int = 16) -> None:
    """Append events to an event log bucketed by order ID."""
    append_by_order(warehouse, read_log(warehouse.spark, events), buckets)


def history(warehouse: Warehouse, orders: Sequence[str]) -> None:
    """Show the events of some orders from the log that file-by-order keeps."""
    order_ids = warehouse.spark.createDataFrame(
        [(order_id,) for order_id in orders], "order_id string"
    )
    _print_tsv(
        order_history(warehouse, order_ids).orderBy(
            "order_id", "event_seq", "ingested_at"
        )
    )


def refresh(warehouse: Warehouse, events: str) -> None:
    """Apply events after the stored watermark to the current orders table and the fact table."""
    catalog, stores = _load_dimensions(warehouse)
    incremental.refresh_fact(
        warehouse, _read_new_events(warehouse, events), catalog, stores
    )


def backfill(warehouse: Warehouse, month: date) -> None:
    """Rebuild one month of the fact table from the stored models."""
    gold.backfill_month(warehouse, month, *_load_dimensions(warehouse))


def report(
    warehouse: Warehouse,
    month: date,
    status: str = COMPLETED,
    exclude: Sequence[str] = (),
) -> None:
    """Show a month's revenue and top categories per store, from the fact table."""
    included_lines = revenue.filter_in_scope(
        warehouse.read(FACT), month, status
    ).filter(~revenue.is_excluded(exclude))
    _print_tsv(
        revenue.with_total(revenue.revenue_per_store(included_lines)).orderBy(
            "is_total", "store_id"
        )
    )
    _print_tsv(revenue.top_categories(included_lines).orderBy("store_id", "category"))


def check(warehouse: Warehouse, month: date, source: str | None = None) -> None:
    """Run the quality gate and reconcile the models against the bronze layer or the given source tables."""
    raw = RawTables.read(warehouse.spark, source) if source else read_bronze(warehouse)
    outcomes = [
        gate.run_quality_gate(warehouse, raw),
        gate.run_reconciliation(warehouse, raw, month),
    ]
    for outcome in outcomes:
        _print_tsv(outcome.results)
    if failed := [name for outcome in outcomes for name in outcome.failed]:
        raise QualityError(f"failed checks: {', '.join(failed)}")


def compact(warehouse: Warehouse) -> None:
    """Compact each table's appends and upserts, and list the directories no longer referenced by any table."""
    for table_name in warehouse.table_names():
        warehouse.compact(table_name)
    for folder in warehouse.unused_folders():
        print(folder)


def stream_landing(warehouse: Warehouse, landing: str, pace: Pace) -> None:
    """Append CSV files to the bronze layer as they arrive in a landing directory."""
    landing_stream.ingest_landing(warehouse, landing, pace).awaitTermination()


def stream_orders(warehouse: Warehouse, events: str, pace: Pace) -> None:
    """Stream change events into the current orders table."""
    model_streams.maintain_orders(warehouse, events, pace).awaitTermination()


def stream_unique_events(warehouse: Warehouse, events: str, pace: Pace) -> None:
    """Stream events into a deduplicated change log."""
    model_streams.deduplicate_events(warehouse, events, pace).awaitTermination()


def stream_lines(warehouse: Warehouse, items: str, source: str, pace: Pace) -> None:
    """Incrementally update the cleaned order lines, using products from the source directory."""
    products = read_source(warehouse.spark, source, "products")
    model_streams.maintain_lines(warehouse, items, products, pace).awaitTermination()


def stream_revenue(warehouse: Warehouse, events: str, source: str, pace: Pace) -> None:
    """Incrementally update revenue per month and store, using order lines from the source directory."""
    lines = priced_lines(read_source(warehouse.spark, source, "order_items"))
    revenue_streams.maintain_store_revenue(
        warehouse, events, lines, pace
    ).awaitTermination()


def stream_fact(
    warehouse: Warehouse, events: str, items: str, source: str, pace: Pace
) -> None:
    """Incrementally update both models and the fact table, using products and stores from the source directory."""
    dimensions = (
        read_source(warehouse.spark, source, name) for name in ("products", "stores")
    )
    revenue_streams.maintain_fact(
        warehouse, events, items, *dimensions, pace
    ).awaitTermination()


def stream_feed_health(warehouse: Warehouse, events: str, pace: Pace) -> None:
    """Track hourly counts of events, unparseable timestamps, late arrivals and stale deletes."""
    feed_streams.monitor_feed(warehouse, events, pace).awaitTermination()


def stream_alerts(warehouse: Warehouse, events: str, pace: Pace) -> None:
    """Raise an alert for each order that is still open after a day."""
    feed_streams.alert_stalled_orders(warehouse, events, pace=pace).awaitTermination()


def query(
    spark: SparkSession,
    name: str,
    source: str,
    month: date | None = None,
    output: str | None = None,
) -> None:
    """Run a named query on Parquet or CSV source tables, or on the bronze layer of a warehouse."""
    query_fn = discover_queries().get(name)
    if query_fn is None:
        raise SystemExit(f"there is no query {name}; see list-queries")
    if month and "month" not in inspect.signature(query_fn).parameters:
        raise SystemExit(f"{name} takes no month")
    result = query_fn(spark, source, month=month) if month else query_fn(spark, source)
    if output:
        result.write.parquet(output)
    else:
        _print_tsv(result)


def list_queries() -> None:
    """List the named queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name:<30}{inspect.getdoc(query_fn)}")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"orderflow.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _load_dimensions(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    return delivery.current_catalog(warehouse), warehouse.read(BRONZE["stores"])


def _read_new_events(warehouse: Warehouse, events: str) -> DataFrame:
    landing_stream.file_new_events(warehouse, events)
    return read_days_from_watermark(warehouse, ORDERS_WATERMARK)


def _print_tsv(df: DataFrame) -> None:
    """Print all rows as TSV without truncation, fetching one partition at a time to the driver."""
    tsv_writer = writer(sys.stdout, delimiter="\t", lineterminator="\n")
    tsv_writer.writerow(df.columns)
    tsv_writer.writerows(
        df.select(*(col(name).cast("string") for name in df.columns)).toLocalIterator()
    )
