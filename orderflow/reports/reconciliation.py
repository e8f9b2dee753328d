"""Reconciliation of reported revenue: why lines were excluded, and restatements after month-end close."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from orderflow.functions.money import AMOUNT_TYPE, sum_or_zero
from orderflow.functions.timestamps import (
    next_month_start,
    month_literal,
    truncate_to_month,
)
from orderflow.operators.lines import (
    LINE_KEY,
    line_revenue,
    aggregate_order_amounts,
    parse_lines,
)
from orderflow.operators.orders import (
    COMPLETED,
    CREATE_OP,
    DELETED,
    REFUNDED,
    VOIDED,
    events_to_states,
    merge_states,
    state_sort_key,
    tombstone_status,
)
from orderflow.operators.relational import (
    explode_labelled_rows,
    aggregate_by_label,
    union_all,
)
from orderflow.operators.skew import split_and_repartition, skew_join_parts
from orderflow.reports.revenue import filter_in_scope


def revenue_bridge(items: DataFrame, orders: DataFrame, month: date) -> DataFrame:
    """Aggregate raw lines by the first reason that excludes them from the monthly report, or as ``reported``."""
    n_duplicates = col("count") - 1
    per_order = union_all(
        parse_lines(part)
        .groupBy(*LINE_KEY)
        .count()
        .groupBy("order_id")
        .agg(
            count("*").alias("kept_rows"),
            F.sum(line_revenue()).alias("kept_revenue"),
            F.sum(n_duplicates).alias("repeated_rows"),
            F.sum(when(n_duplicates > 0, n_duplicates * line_revenue())).alias(
                "repeated_revenue"
            ),
        )
        for part in split_and_repartition(items, "order_id")
    )
    status = col("current_status")
    reasons = {
        "unknown_order": col("latest_op").isNull(),
        "no_create_month": col("create_month").isNull(),
        "other_month": col("create_month") != month_literal(month),
        **{name: status == name for name in (DELETED, REFUNDED, VOIDED)},
        "not_completed": ~status.eqNullSafe(COMPLETED),
        "reported": lit(True),
    }
    classified = per_order.join(orders, "order_id", "left").withColumn(
        "reason",
        coalesce(*(when(condition, name) for name, condition in reasons.items())),
    )

    def build_bucket_aggs(
        row_count: Column | str, revenue: Column | str
    ) -> dict[str, Column]:
        return {
            "row_count": coalesce(F.sum(row_count), lit(0)),
            "net_revenue": sum_or_zero(revenue),
        }

    buckets = {"duplicate": build_bucket_aggs("repeated_rows", "repeated_revenue")}
    for name in reasons:
        condition = col("reason") == name
        buckets[name] = build_bucket_aggs(
            when(condition, col("kept_rows")), when(condition, col("kept_revenue"))
        )
    return aggregate_by_label(classified, "bucket", buckets)


def revenue_restatement(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each store's monthly revenue as reported at month-end close with its current value."""
    was_in_month = truncate_to_month(col("create_at_close")) == col("report_month")
    versions = {
        "reported_revenue": {
            "create_month": when(was_in_month, col("report_month")),
            "store_id": col("at_close.store_id"),
            "current_status": tombstone_status(
                col("at_close.latest_op"), col("at_close.latest_status")
            ),
        },
        "current_revenue": {
            name: col(name) for name in ("create_month", "store_id", "current_status")
        },
    }
    orders = _with_state_at_close(events).join(
        aggregate_order_amounts(lines), "order_id"
    )
    return (
        filter_in_scope(
            orders.select(explode_labelled_rows("version", versions), "net_revenue"),
            month=None,
        )
        .groupBy("create_month", "store_id")
        .agg(
            *(
                sum_or_zero(when(col("version") == name, col("net_revenue"))).alias(
                    name
                )
                for name in versions
            )
        )
        .withColumn(
            "adjustment",
            (col("current_revenue") - col("reported_revenue")).cast(AMOUNT_TYPE),
        )
    )


def _with_state_at_close(events: DataFrame) -> DataFrame:
    """Return current orders that have a create event, with their state as of the close of ``report_month``.

    An order can only have been reported in one month: the earliest whose create event was ingested
    by the cutoff, because that event excludes the order from all later months. The log is therefore
    replayed once with a per-order cutoff, instead of once per month.
    """
    ingested_at = col("ingested_at")
    create_month = truncate_to_month(col("create_ts"))
    report_months = (
        events_to_states(events.filter(col("op") == CREATE_OP), ingested_at)
        .groupBy("order_id")
        .agg(
            F.min(
                when(ingested_at <= next_month_start(create_month), create_month)
            ).alias("report_month")
        )
    )
    is_on_time = ingested_at <= next_month_start(col("report_month"))
    return union_all(
        merge_states(
            events_to_states(part, ingested_at, "report_month"),
            report_month=F.min("report_month"),
            at_close=F.max(when(is_on_time, state_sort_key())),
            create_at_close=F.min(when(is_on_time, col("create_ts"))),
        )
        for part in skew_join_parts(events, report_months, "order_id", colocate=True)
    )
