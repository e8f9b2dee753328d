"""Sensitivity analysis of the cleaning rules. A report that skips one still looks plausible; this measures the error."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when

from orderflow.functions.money import AMOUNT_TYPE, CURRENCY_SYMBOL, sum_or_zero
from orderflow.functions.timestamps import (
    STANDARD_FORMAT,
    month_literal,
    truncate_to_month,
    try_parse_timestamp,
)
from orderflow.operators.catalog import deduplicate_products
from orderflow.operators.lines import LINE_KEY, line_revenue, parse_lines, with_catalog
from orderflow.operators.orders import (
    COMPLETED,
    CREATE_OP,
    events_to_states,
    merge_states,
    state_sort_key,
    tombstone_status,
)
from orderflow.operators.relational import aggregate_by_label, union_all
from orderflow.operators.skew import split_and_repartition
from orderflow.sources.raw import RawTables


def cleaning_rule_impact(raw: RawTables, month: date) -> DataFrame:
    """Compute the month's order count, total revenue and revenue ``error`` with each rule omitted in turn.

    All variants are computed in one pass over the events and one over the lines.
    """
    line_amounts = _amounts_without_line_rules()
    sum_exprs = (F.sum(amount).alias(name) for name, amount in line_amounts.items())
    order_amounts = _deduplicated_lines(raw).groupBy("order_id").agg(*sum_exprs)
    orders = _orders_with_naive_columns(raw.order_events).join(
        order_amounts, "order_id"
    )

    order_filters = _in_scope_without_order_rules(month)
    variants = {name: (in_scope, "none") for name, in_scope in order_filters.items()}
    variants |= {name: (order_filters["none"], name) for name in line_amounts}
    revenue = {
        name: sum_or_zero(when(in_scope, col(amount)))
        for name, (in_scope, amount) in variants.items()
    }
    metrics = {
        name: {
            "order_count": count_if(in_scope),
            "net_revenue": revenue[name],
            "error": (revenue[name] - revenue["none"]).cast(AMOUNT_TYPE),
        }
        for name, (in_scope, _) in variants.items()
    }
    return aggregate_by_label(orders, "omitted_rule", metrics)


def _orders_with_naive_columns(events: DataFrame) -> DataFrame:
    """Return current orders with extra status and creation time columns that each skip a cleaning rule."""
    status = tombstone_status(col("latest_op"), col("latest_status"))
    standard_ts = try_parse_timestamp(col("event_ts"), STANDARD_FORMAT)
    return merge_states(
        events_to_states(events, "order_status", "event_ts"),
        raw_status=max_by("order_status", struct(state_sort_key(), "order_status")),
        status_by_clock=max_by(status, struct("latest_event_ts", state_sort_key())),
        standard_create_ts=F.min(when(col("latest_op") == CREATE_OP, standard_ts)),
    )


def _in_scope_without_order_rules(month: date) -> dict[str, Column]:
    def is_in_scope(status: Column, timestamp_col: str = "create_ts") -> Column:
        return (status == COMPLETED) & (
            truncate_to_month(col(timestamp_col)) == month_literal(month)
        )

    status = col("current_status")
    return {
        "none": is_in_scope(status),
        "normalize_status": is_in_scope(
            tombstone_status(col("latest_op"), col("raw_status"))
        ),
        "order_by_sequence": is_in_scope(col("status_by_clock")),
        "override_deletes": is_in_scope(col("latest_status")),
        "read_fallback_layout": is_in_scope(status, "standard_create_ts"),
        "use_create_month": is_in_scope(status, "latest_event_ts"),
    }


def _deduplicated_lines(raw: RawTables) -> DataFrame:
    """Clean and deduplicate lines, recording the number of ``copies`` and the cleaning flags of the ``kept`` row."""
    items = raw.order_items.withColumn(
        "had_symbol", col("unit_price").contains(CURRENCY_SYMBOL)
    )
    retained_row = F.min(
        struct("order_item_id", "is_discount_imputed", "had_symbol")
    ).alias("kept")
    lines = union_all(
        parse_lines(part, ["had_symbol"])
        .groupBy(*LINE_KEY)
        .agg(retained_row, count("*").alias("copies"))
        for part in split_and_repartition(items, "order_id")
    )
    return with_catalog(
        lines.withColumn("net_revenue", line_revenue()),
        deduplicate_products(raw.products),
    )


def _amounts_without_line_rules() -> dict[str, Column]:
    amount = col("net_revenue")
    return {
        "none": amount,
        "strip_currency": when(~col("kept.had_symbol"), amount),
        "default_discount": when(~col("kept.is_discount_imputed"), amount),
        "keep_unknown_products": when(~col("is_orphan_product"), amount),
        "drop_duplicates": amount * col("copies"),
    }
