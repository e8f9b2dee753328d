"""Audits of the change log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from orderflow.functions.text import normalize_text
from orderflow.functions.timestamps import (
    STANDARD_FORMAT,
    POS_TIMESTAMP_FORMATS,
    TimestampFormat,
    truncate_to_month,
    parse_timestamp_any,
    seconds_between,
    try_parse_timestamp,
)
from orderflow.operators.orders import CREATE_OP, is_stale_delete, parse_events
from orderflow.operators.relational import (
    explode_labelled_rows,
    aggregate_by_label,
    lookup_join,
    union_all,
)
from orderflow.operators.sequences import WithNeighbours, apply_with_neighbours
from orderflow.operators.skew import split_and_repartition
from orderflow.sources.schemas import FEED_EVENT


def status_variants(events: DataFrame) -> DataFrame:
    """Return each raw status with its normalized value and the number of variants that share that value."""
    variants = (
        events.groupBy(col("order_status").alias("raw_status"))
        .agg(count("*").alias("event_count"))
        .select(
            "raw_status",
            normalize_text(col("raw_status")).alias("status_norm"),
            "event_count",
        )
    )
    variant_counts = variants.groupBy("status_norm").agg(
        count("*").alias("variant_count")
    )
    return lookup_join(variants, variant_counts, "status_norm", nulls_match=True)


def timestamp_formats(events: DataFrame) -> DataFrame:
    """Count all events and create events per timestamp format, including missing and unparseable timestamps."""
    raw_ts = col("event_ts")
    format_name = coalesce(
        *(
            when(try_parse_timestamp(raw_ts, fmt).isNotNull(), fmt.name)
            for fmt in POS_TIMESTAMP_FORMATS
        ),
        when(raw_ts.isNull(), "missing").otherwise("unreadable"),
    )
    counts = {
        name: {
            "event_count": count_if(col("layout") == name),
            "create_count": count_if(
                (col("layout") == name) & (col("op") == CREATE_OP)
            ),
        }
        for name in (
            *(fmt.name for fmt in POS_TIMESTAMP_FORMATS),
            "missing",
            "unreadable",
        )
    }
    return aggregate_by_label(
        events.withColumn("layout", format_name), "layout", counts
    )


def parse_fallback_impact(events: DataFrame) -> DataFrame:
    """Compare order counts per create month with and without the fallback timestamp formats."""

    def parse_create_month(formats: Sequence[TimestampFormat]) -> Column:
        return truncate_to_month(
            F.min(
                when(
                    col("op") == CREATE_OP,
                    parse_timestamp_any(col("event_ts"), formats),
                )
            )
        )

    month_pair_counts = (
        events.groupBy("order_id")
        .agg(
            parse_create_month(POS_TIMESTAMP_FORMATS).alias("with_fallback"),
            parse_create_month([STANDARD_FORMAT]).alias("without_fallback"),
        )
        .groupBy("with_fallback", "without_fallback")
        .count()
    )
    modes = ("with_fallback", "without_fallback")
    return (
        month_pair_counts.select(
            explode_labelled_rows(
                "reading", {name: {"create_month": col(name)} for name in modes}
            ),
            "count",
        )
        .groupBy("create_month")
        .agg(
            *(
                F.sum(when(col("reading") == name, col("count")).otherwise(0)).alias(
                    name
                )
                for name in modes
            )
        )
        .withColumn("orders_lost", col("with_fallback") - col("without_fallback"))
    )


def sequence_time_conflicts(events: DataFrame) -> DataFrame:
    """Return events timestamped earlier than the previous event in their order's sequence."""

    def link_adjacent_events(
        split_df: DataFrame, with_neighbours: WithNeighbours
    ) -> DataFrame:
        event_times = (
            parse_events(split_df)
            .groupBy("order_id", "event_seq")
            .agg(F.min("event_ts_parsed").alias("event_time"))
        )
        return with_neighbours(
            event_times.filter(col("event_time").isNotNull()), "event_seq"
        )

    return (
        apply_with_neighbours(events, "order_id", link_adjacent_events)
        .filter(col("event_time") < col("previous.event_time"))
        .select(
            "order_id",
            "event_seq",
            "event_time",
            col("previous.event_seq").alias("prev_event_seq"),
            col("previous.event_time").alias("prev_event_time"),
            seconds_between(col("event_time"), col("previous.event_time")).alias(
                "seconds_back"
            ),
        )
    )


def sequence_gaps(events: DataFrame) -> DataFrame:
    """Return the ranges of missing sequence numbers between 1 and each order's maximum."""

    def link_adjacent_seqs(
        split_df: DataFrame, with_neighbours: WithNeighbours
    ) -> DataFrame:
        return with_neighbours(split_df.distinct(), "event_seq")

    event_seqs = events.select("order_id", "event_seq").filter(col("event_seq") >= 1)
    gaps = apply_with_neighbours(event_seqs, "order_id", link_adjacent_seqs).select(
        "order_id",
        (coalesce("previous.event_seq", lit(0)) + 1).alias("gap_start"),
        (col("event_seq") - 1).alias("gap_end"),
    )
    return gaps.filter(col("gap_start") <= col("gap_end"))


def stale_deletes(orders: DataFrame) -> DataFrame:
    """Return deleted orders whose delete event still carries an active status."""
    return orders.filter(
        is_stale_delete(col("latest_op"), col("latest_status"))
    ).select(
        "order_id",
        "store_id",
        "latest_event_seq",
        col("latest_status").alias("stale_status"),
        "create_month",
    )


def check_create_events(events: DataFrame) -> DataFrame:
    """Count distinct create events per order. ``violation`` is null if there is exactly one, at sequence 1."""
    create_event = when(
        col("op") == CREATE_OP,
        struct(*(name for name in FEED_EVENT.names if name != "order_id")),
    )
    splits = split_and_repartition(
        events.select("order_id", create_event.alias("create")), "order_id"
    )
    aggregates = count("create").alias("create_count"), F.min("create.event_seq").alias(
        "first_create_seq"
    )
    orders = union_all(
        split_df.distinct().groupBy("order_id").agg(*aggregates) for split_df in splits
    )
    violation = (
        when(col("create_count") == 0, "missing")
        .when(col("create_count") > 1, "multiple")
        .when(col("first_create_seq") != 1, "not_first")
    )
    return orders.select(
        "order_id", violation.alias("violation"), "create_count", "first_create_seq"
    )
