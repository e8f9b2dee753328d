"""Derive the current state of each order from the change log.

An order's state is its latest event plus its earliest create time. Both aggregates are
associative, commutative and idempotent, so hot keys are partially aggregated before the shuffle,
and late, duplicate or out-of-order events produce the same state as a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, struct, when

from orderflow.functions.text import normalize_text
from orderflow.functions.timestamps import truncate_to_month, parse_timestamp_any

CREATE_OP, DELETE_OP = "c", "d"
COMPLETED = "completed"
PENDING = "pending"
REFUNDED = "refunded"
VOIDED = "voided"
DELETED = "deleted"
REVERSED_STATUSES = (REFUNDED, VOIDED, DELETED)

# The published columns. The model also has ``latest_status``, the status recorded on the latest
# event, which upserts need to break ties and audits need to find stale deletes.
ORDER_COLUMNS = (
    "order_id",
    "store_id",
    "customer_id",
    "latest_event_seq",
    "latest_op",
    "current_status",
    "latest_event_ts",
    "create_ts",
    "create_month",
)
CHANGE_COLUMNS = ("previous", "new_events", "last_arrival")


def parse_events(events: DataFrame) -> DataFrame:
    """Add ``status_norm`` and ``event_ts_parsed`` to raw change events."""
    return events.withColumns(
        {
            "status_norm": normalize_text(
                col("order_status"), usual=(PENDING, COMPLETED)
            ),
            "event_ts_parsed": parse_timestamp_any(col("event_ts")),
        }
    )


def tombstone_status(op: Column, status: Column) -> Column:
    """Return ``deleted`` for a delete event, and the event's own status otherwise."""
    return when(op == DELETE_OP, DELETED).otherwise(status)


def is_stale_delete(op: Column, status: Column) -> Column:
    """Return whether an event is a delete with a non-empty status other than ``deleted``."""
    return (op == DELETE_OP) & ~status.isin("", DELETED)


def events_to_states(events: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Map each event to the order state schema, passing ``extra_cols`` through."""
    return parse_events(events).select(
        "order_id",
        "store_id",
        "customer_id",
        col("event_seq").alias("latest_event_seq"),
        col("op").alias("latest_op"),
        col("status_norm").alias("latest_status"),
        col("event_ts_parsed").alias("latest_event_ts"),
        when(col("op") == CREATE_OP, col("event_ts_parsed")).alias("create_ts"),
        *extra_cols,
    )


def state_sort_key() -> Column:
    """Return a struct that sorts an order's latest state last.

    The sequence number takes precedence because point-of-sale clocks are unreliable. Deletes
    win ties, and the remaining fields make the ordering deterministic.
    """
    return struct(
        "latest_event_seq",
        (col("latest_op") == DELETE_OP).alias("is_delete"),
        "latest_event_ts",
        "latest_status",
        "latest_op",
        "store_id",
        "customer_id",
    )


def merge_states(states: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Merge states into one row per order, computing ``extra_aggs`` in the same aggregation."""
    merged = states.groupBy("order_id").agg(
        F.max(state_sort_key()).alias("winner"),
        F.min("create_ts").alias("create_ts"),
        *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
    )
    return merged.select(
        "*",
        "winner.*",
        tombstone_status(col("winner.latest_op"), col("winner.latest_status")).alias(
            "current_status"
        ),
        truncate_to_month(col("create_ts")).alias("create_month"),
    ).select(*ORDER_COLUMNS, "latest_status", *extra_aggs)


def current_orders(events: DataFrame) -> DataFrame:
    """Return the current state of each order in a change log or change stream.

    Deleted orders are retained with status ``deleted``. ``create_month`` comes from the earliest
    create event with a parseable timestamp, and is null if there is none.
    """
    return merge_states(events_to_states(events))


def with_naive_delete_status(orders: DataFrame) -> DataFrame:
    """Return a deliberately incorrect model that uses the status on delete events, for comparison."""
    return orders.withColumn("current_status", col("latest_status"))


def apply_events(existing_orders: DataFrame | None, events: DataFrame) -> DataFrame:
    """Merge new ``events`` into ``existing_orders``, the stored rows of the same orders, if any.

    The result includes the :data:`CHANGE_COLUMNS`: the order's stored row as the struct
    ``previous`` (null for a new order), and the count and latest ingestion time of its new events.
    """
    new_states = events_to_states(events, "ingested_at")
    existing_orders = (
        current_orders(events).limit(0) if existing_orders is None else existing_orders
    )
    existing_states = existing_orders.withColumn("previous", struct(*ORDER_COLUMNS))
    return merge_states(
        new_states.unionByName(existing_states, allowMissingColumns=True),
        previous=first("previous", ignorenulls=True),
        new_events=count("ingested_at"),
        last_arrival=F.max("ingested_at"),
    )
