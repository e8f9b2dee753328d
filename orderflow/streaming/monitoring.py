"""Streaming jobs that monitor the health of the event feed."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.timestamps import timestamp_literal
from orderflow.operators.orders import (
    COMPLETED,
    DELETE_OP,
    REFUNDED,
    VOIDED,
    is_stale_delete,
    parse_events,
)
from orderflow.session import cached, run_concurrently
from orderflow.sources.event_log import read_watermark, save_watermark
from orderflow.sources.schemas import ORDER_EVENTS
from orderflow.sources.warehouse import Warehouse
from orderflow.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    is_first_batch,
    start,
    with_batch_time,
)

FEED_HOURS = "monitor/feed_hours"
STALLED_ORDERS = "monitor/stalled_orders"
OPEN_DEADLINES = "monitor/open_deadlines"

ONE_DAY = timedelta(hours=24)

_FEED_CLOCK = "feed_clock"


def feed_hours(events: DataFrame, late_threshold: timedelta = ONE_DAY) -> DataFrame:
    """Count events and data quality issues per ingestion hour, for a batch or streaming DataFrame."""
    event_time = col("event_ts_parsed")
    ingested_at = col("ingested_at")
    return (
        parse_events(events)
        .groupBy(window(ingested_at, "1 hour")["start"].alias("hour_start"))
        .agg(
            count("*").alias("event_count"),
            count_if(event_time.isNull()).alias("unreadable_times"),
            count_if(ingested_at - event_time > lit(late_threshold)).alias(
                "late_events"
            ),
            count_if(is_stale_delete(col("op"), col("status_norm"))).alias(
                "stale_deletes"
            ),
        )
    )


def monitor_feed(
    warehouse: Warehouse, events_folder: str, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the :func:`feed_hours` metrics, including the current hour. State grows by one small row per hour."""
    hourly_metrics = feed_hours(
        pace.parquet(warehouse.spark, events_folder, ORDER_EVENTS)
    )
    upsert = partial(warehouse.upsert, FEED_HOURS, key=["hour_start"])
    return start(
        warehouse, "feed_stream", hourly_metrics, upsert, pace, owns=[FEED_HOURS]
    )


def alert_stalled_orders(
    warehouse: Warehouse,
    events_folder: str,
    patience: timedelta = ONE_DAY,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Emit one alert for each order that does not reach a terminal state within ``patience`` of its first event.

    Timeouts use the latest ingestion time seen, not the wall clock, so a replay emits the same alerts.
    Files must therefore arrive in ingestion order.
    """
    ingested_at = col("ingested_at")
    is_terminal = (col("op") == DELETE_OP) | col("status_norm").isin(
        COMPLETED, REFUNDED, VOIDED
    )
    orders = (
        with_batch_time(
            parse_events(pace.parquet(warehouse.spark, events_folder, ORDER_EVENTS))
        )
        .groupBy("order_id")
        .agg(
            F.min(ingested_at).alias("first_seen"),
            F.min(when(is_terminal, ingested_at)).alias("settled_at"),
            F.max(ingested_at).alias("last_seen"),
            is_first_batch().alias("is_open"),
        )
    )

    def process_batch(batch: DataFrame) -> None:
        with cached(batch):
            _update_deadlines(warehouse, batch, patience)

    return start(
        warehouse,
        "stalled_stream",
        orders,
        process_batch,
        pace,
        owns=[STALLED_ORDERS, OPEN_DEADLINES],
    )


def _update_deadlines(
    warehouse: Warehouse, orders: DataFrame, timeout: timedelta
) -> None:
    """Add a deadline for each new order, clear those that were met, and alert on those the watermark has passed."""
    save_watermark(warehouse, _FEED_CLOCK, orders.agg(F.max("last_seen")).first()[0])
    watermark = read_watermark(warehouse, _FEED_CLOCK)
    if warehouse.has(OPEN_DEADLINES):
        open_orders = warehouse.read(OPEN_DEADLINES).select(
            "order_id", "first_seen", lit(True).alias("is_open")
        )
        orders = orders.unionByName(open_orders, allowMissingColumns=True)
    deadline = F.min("first_seen") + lit(timeout)
    is_unsettled = bool_or("is_open") & ~(F.min("settled_at") <= deadline).eqNullSafe(
        True
    )
    unsettled_orders = (
        orders.groupBy("order_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            deadline.alias("deadline"),
            is_unsettled.alias("is_unsettled"),
        )
        .filter("is_unsettled")
        .drop("is_unsettled")
    )
    is_overdue = (
        col("deadline") < timestamp_literal(watermark) if watermark else lit(False)
    )
    run_concurrently(
        warehouse.spark,
        partial(warehouse.append, STALLED_ORDERS, unsettled_orders.filter(is_overdue)),
        partial(warehouse.store, OPEN_DEADLINES, unsettled_orders.filter(~is_overdue)),
    )
