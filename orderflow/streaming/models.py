"""Streaming jobs that maintain the models incrementally.

They run the batch aggregations as streaming aggregations. Partial aggregation reduces hot keys before
the shuffle, the state store holds each key's running result, and only keys with new rows are written.
The cost of a micro-batch therefore scales with its input rather than with the size of the table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators.catalog import deduplicate_products
from orderflow.operators.lines import (
    LINE_KEY,
    clean_lines,
    merge_duplicates,
    parse_lines,
)
from orderflow.operators.orders import current_orders
from orderflow.operators.skew import scale_shuffle_partitions_for_count
from orderflow.sources.layers import LINES, ORDERS
from orderflow.sources.schemas import ORDER_EVENTS, ORDER_ITEMS, FEED_EVENT
from orderflow.sources.warehouse import Warehouse
from orderflow.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    is_first_batch,
    start,
    with_batch_time,
)

UNIQUE_EVENTS = "silver/stg_order_events"


def maintain_orders(
    warehouse: Warehouse, events_folder: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the current row of each order. Deleted orders stay in state, so a stale update cannot restore them."""
    orders = current_orders(pace.parquet(warehouse.spark, events_folder, ORDER_EVENTS))
    upsert = partial(warehouse.upsert, ORDERS, key=["order_id"], cluster_by="order_id")
    return start(warehouse, "orders_stream", orders, upsert, pace, owns=[ORDERS])


def maintain_lines(
    warehouse: Warehouse,
    items_folder: str,
    products: DataFrame,
    pace: Pace = AVAILABLE_NOW,
    expected_lines: int = 0,
) -> StreamingQuery:
    """Upsert cleaned order lines, deduplicating across batches and keeping the lowest ID regardless of arrival order.

    State stores and shuffles are sized for ``expected_lines``, the total over the stream's lifetime.
    """
    catalog = deduplicate_products(products)

    def upsert_batch(batch: DataFrame) -> None:
        with scale_shuffle_partitions_for_count(warehouse.spark, expected_lines):
            warehouse.upsert(
                LINES, clean_lines(batch, catalog), LINE_KEY, cluster_by="order_id"
            )

    lines = merge_duplicates(
        parse_lines(pace.parquet(warehouse.spark, items_folder, ORDER_ITEMS))
    )
    return start(
        warehouse,
        "lines_stream",
        lines,
        upsert_batch,
        pace,
        owns=[LINES],
        state_rows=expected_lines,
    )


def deduplicate_events(
    warehouse: Warehouse, events_folder: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each distinct event once, no matter how late its duplicates arrive.

    ``dropDuplicates`` would shuffle every copy of a heavily redelivered event to one task. An
    aggregation combines the duplicates map-side instead.
    """
    events = with_batch_time(pace.parquet(warehouse.spark, events_folder, ORDER_EVENTS))
    new_events = (
        events.groupBy(*FEED_EVENT.names)
        .agg(is_first_batch().alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    append = partial(warehouse.append, UNIQUE_EVENTS)
    return start(
        warehouse, "dedup_stream", new_events, append, pace, owns=[UNIQUE_EVENTS]
    )
