"""Order status history and transition metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from orderflow.functions.timestamps import seconds_between
from orderflow.operators.orders import (
    events_to_states,
    state_sort_key,
    tombstone_status,
)
from orderflow.operators.sequences import WithNeighbours, apply_with_neighbours


def status_history(events: DataFrame) -> DataFrame:
    """Return one row per order status period (SCD Type 2). Periods follow event sequence numbers, not timestamps."""
    return apply_with_neighbours(events, "order_id", _build_status_periods).select(
        "order_id",
        "from_seq",
        "status",
        col("next.from_seq").alias("next_seq"),
        "valid_from",
        col("next.valid_from").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )


def status_transitions(events: DataFrame) -> DataFrame:
    """Return the count and mean duration of each status transition. The mean excludes null and negative durations."""
    elapsed = seconds_between(col("valid_from"), col("next.valid_from"))
    valid_seconds = when(elapsed >= 0, elapsed)
    return (
        apply_with_neighbours(events, "order_id", _build_status_periods)
        .filter(col("next").isNotNull())
        .groupBy(
            col("status").alias("from_status"), col("next.status").alias("to_status")
        )
        .agg(
            count("*").alias("transition_count"),
            count(valid_seconds).alias("timed_count"),
            avg(valid_seconds).alias("mean_seconds"),
        )
    )


def _build_status_periods(
    events: DataFrame, with_neighbours: WithNeighbours
) -> DataFrame:
    """Return the first event of each status period, with the following period's first event as ``next``."""
    deduplicated = (
        events_to_states(events)
        .groupBy("order_id", col("latest_event_seq").alias("from_seq"))
        .agg(F.max(state_sort_key()).alias("winner"))
        .select(
            "order_id",
            "from_seq",
            tombstone_status(
                col("winner.latest_op"), col("winner.latest_status")
            ).alias("status"),
            col("winner.latest_event_ts").alias("valid_from"),
        )
    )
    is_status_change = col("previous").isNull() | ~col("previous.status").eqNullSafe(
        col("status")
    )
    period_starts = (
        with_neighbours(deduplicated, "from_seq")
        .filter(is_status_change)
        .select(deduplicated.columns)
    )
    return with_neighbours(period_starts, "from_seq")
