"""The steps of a full build. Each writes its tables and publishes them only if its checks pass."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from orderflow.operators.catalog import deduplicate_products
from orderflow.operators.fact import fact_from_raw, order_revenue_fact
from orderflow.operators.lines import clean_order_items, is_flagged
from orderflow.operators.orders import current_orders
from orderflow.operators.skew import scale_shuffle_partitions
from orderflow.quality.lines import is_malformed_price, malformed_prices
from orderflow.quality.models import QualityError, require_valid_orders
from orderflow.session import materialize, run_concurrently
from orderflow.sources.event_log import events_since, save_watermark
from orderflow.sources.layers import (
    BRONZE,
    CATALOG,
    DELIVERED_FILES,
    FACT,
    LANDING_STREAM,
    LINES,
    MODELLED_VERSION,
    ORDERS,
    ORDERS_WATERMARK,
    QUARANTINE,
)
from orderflow.sources.raw import RawTables
from orderflow.sources.warehouse import Warehouse

LINE_SORT_COLUMNS = ("order_id", "order_item_id")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LineSummary:
    """Row counts from cleaning the raw order lines."""

    raw_rows: int
    unreadable_prices: int
    clean_lines: int
    flagged_lines: int

    @property
    def duplicates_dropped(self) -> int:
        """The number of raw rows removed by deduplication."""
        return self.raw_rows - self.clean_lines


@dataclass(frozen=True)
class StrictLoadResult:
    """Whether the lines were ``published``, and any ``malformed`` prices that blocked the load."""

    published: bool
    malformed: DataFrame


def write_bronze(
    warehouse: Warehouse, raw: RawTables, replace: bool = False
) -> dict[str, int]:
    """Write the sources to bronze unchanged, then validate and return their row counts.

    Replacing bronze also clears the record of ingested files, so the next refresh reloads them.
    """
    if not replace:
        warehouse.require_absent(BRONZE.values())

    def copy_table(name: str, source: DataFrame) -> tuple[str, int]:
        actual = warehouse.store(BRONZE[name], source).count()
        expected = raw.row_count(name)
        if actual != expected:
            raise QualityError(f"{name} has {expected} rows, but {actual} were stored")
        log.info("%s: %d rows", BRONZE[name], actual)
        return name, actual

    with warehouse.transaction():
        warehouse.drop(QUARANTINE, DELIVERED_FILES, CATALOG)
        warehouse.set_note(LANDING_STREAM, None)
        warehouse.set_note(MODELLED_VERSION, warehouse.version + 1)
        return dict(
            run_concurrently(
                warehouse.spark,
                *(partial(copy_table, *table) for table in raw.by_name().items()),
            )
        )


def store_orders(
    warehouse: Warehouse, events: DataFrame, until: datetime | None = None
) -> DataFrame:
    """Rebuild the current orders from the full change log, or from events ingested up to ``until``.

    ``until`` is saved as the watermark for incremental runs. Without it they start at the beginning of the log.
    """
    with warehouse.transaction():
        orders = warehouse.store(
            ORDERS,
            current_orders(events_since(events, None, until)),
            cluster_by="order_id",
        )
        require_valid_orders(orders)
        warehouse.set_note(ORDERS_WATERMARK, None)
        save_watermark(warehouse, ORDERS_WATERMARK, until)
    return orders


def store_lines(
    warehouse: Warehouse, items: DataFrame, products: DataFrame, sort: bool = False
) -> DataFrame:
    """Rebuild the clean lines, clustered by order. ``sort`` sorts globally by order and line, which costs a shuffle."""
    lines = clean_order_items(items, products)
    if sort:
        return warehouse.store(LINES, lines.orderBy(*LINE_SORT_COLUMNS))
    return warehouse.store(LINES, lines, cluster_by="order_id")


def write_lines_strict(
    warehouse: Warehouse, items: DataFrame, products: DataFrame
) -> StrictLoadResult:
    """Rebuild the clean lines only if no price is malformed; otherwise leave any existing table unchanged."""
    malformed = materialize(malformed_prices(items), "malformed-prices")
    if not malformed.isEmpty():
        log.warning("%s was not published because some prices are malformed", LINES)
        return StrictLoadResult(False, malformed)
    store_lines(warehouse, items, products)
    return StrictLoadResult(True, malformed)


def summarize_lines(items: DataFrame, lines: DataFrame) -> LineSummary:
    """Count and log the duplicates, flagged lines and malformed prices found during cleaning."""
    raw_counts, clean_counts = run_concurrently(
        items.sparkSession,
        items.agg(count("*"), count_if(is_malformed_price())).first,
        lines.agg(count("*"), count_if(is_flagged())).first,
    )
    summary = LineSummary(*raw_counts, *clean_counts)
    log.info(
        "%s: %d lines, %d flagged, %d duplicates dropped",
        LINES,
        summary.clean_lines,
        summary.flagged_lines,
        summary.duplicates_dropped,
    )
    if summary.unreadable_prices:
        log.warning(
            "%d raw lines have an unreadable price and add no revenue",
            summary.unreadable_prices,
        )
    return summary


def write_silver(
    warehouse: Warehouse, raw: RawTables, until: datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Rebuild both silver models concurrently and return the stored orders and lines."""
    with warehouse.transaction():
        orders, lines = run_concurrently(
            warehouse.spark,
            partial(store_orders, warehouse, raw.order_events, until),
            partial(store_lines, warehouse, raw.order_items, raw.products),
        )
    return orders, lines


def write_fact(
    warehouse: Warehouse, orders: DataFrame, lines: DataFrame, raw: RawTables
) -> DataFrame:
    """Rebuild the fact table, partitioned by ``create_month``."""
    fact = order_revenue_fact(
        orders, lines, deduplicate_products(raw.products), raw.stores
    )
    with scale_shuffle_partitions(lines):
        return warehouse.store(FACT, fact, "create_month")


def write_fact_from_raw(warehouse: Warehouse, raw: RawTables) -> DataFrame:
    """Build the fact table directly from the sources, without writing the intermediate models."""
    with scale_shuffle_partitions(raw.order_items):
        return warehouse.store(FACT, fact_from_raw(raw), "create_month")
