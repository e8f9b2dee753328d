"""Approximate metrics from fixed-size sketches. Partial aggregation in each task keeps hot keys from causing skew."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    min_by,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from orderflow.functions.timestamps import truncate_to_month, seconds_between
from orderflow.operators.lines import aggregate_order_amounts
from orderflow.operators.orders import COMPLETED, parse_events
from orderflow.operators.relational import aggregate_by_label, lookup_join
from orderflow.reports.revenue import filter_in_scope
from orderflow.session import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%, and near-exact counts at low cardinality.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def column_profile(table: DataFrame) -> DataFrame:
    """Compute the row count, null count and approximate distinct count of every column in a single pass."""
    profile = {
        name: {
            "row_count": count("*"),
            "null_count": count_if(col(name).isNull()),
            "distinct_estimate": hll_sketch_estimate(_distinct_sketch(name)),
        }
        for name in table.columns
    }
    return aggregate_by_label(table, "column_name", profile)


def store_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct buying customers per store and month. A null month marks the union of all a store's months."""
    monthly = (
        filter_in_scope(orders, month=None)
        .filter(col("customer_id").isNotNull())
        .groupBy("store_id", "create_month")
        .agg(
            count("*").alias("order_count"),
            _distinct_sketch("customer_id").alias("customers"),
        )
    )
    return monthly.groupingSets(
        [("store_id", "create_month"), ("store_id",)], "store_id", "create_month"
    ).agg(
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"),
    )


def order_value_quantiles(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of completed order values per store. Each result is an actual order value."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    order_amounts = aggregate_order_amounts(lines).filter(
        col("net_revenue").isNotNull()
    )
    values = orders.filter(col("current_status") == COMPLETED).join(
        order_amounts, "order_id"
    )
    values = materialize(values.select("store_id", "net_revenue"), "order-values")
    store_stats = values.groupBy("store_id").agg(
        count("*").alias("order_count"), *_quantiles("net_revenue", quantiles)
    )
    store_stats = materialize(store_stats, "order-value-quantiles")
    # The sketch stores doubles, which lose cent precision on large amounts, so use the nearest actual order value.
    nearest = (
        min_by("net_revenue", F.abs(col("net_revenue") - col(name))).alias(name)
        for name in quantiles
    )
    return (
        lookup_join(values, store_stats, "store_id", nulls_match=True)
        .groupBy("store_id", "order_count")
        .agg(*nearest)
    )


def ingest_lag(events: DataFrame) -> DataFrame:
    """Summarize the lag in seconds from point-of-sale event time to ingestion, per ingestion month."""
    lags = parse_events(events).select(
        truncate_to_month(col("ingested_at")).alias("ingest_month"),
        seconds_between(col("event_ts_parsed"), col("ingested_at")).alias("lag"),
    )
    monthly = lags.groupBy("ingest_month").agg(
        count("lag").alias("event_count"),
        *_quantiles("lag", {"p50": 0.5, "p95": 0.95, "p99": 0.99}),
        F.max("lag").alias("max_lag"),
    )
    return monthly.filter(col("event_count") > 0)


def heavy_hitter_products(items: DataFrame, one_in: int = 200) -> DataFrame:
    """Return the products that appear on at least ``1 / one_in`` of the lines with a non-null product ID.

    A Misra-Gries summary yields at most ``2 * one_in`` candidates with no false negatives.
    A second pass counts only those candidates, so the long tail of the catalog is never shuffled.
    """
    product_ids = items.select("product_id").filter(col("product_id").isNotNull())
    candidates = product_ids.stat.freqItems(
        ["product_id"], support=1 / (2 * one_in)
    ).first()[0]
    candidate_id = when(col("product_id").isin(candidates), col("product_id"))
    counts = product_ids.groupBy(candidate_id.alias("product_id")).agg(
        count("*").alias("line_estimate")
    )
    return (
        counts.agg(
            collect_list(struct("*")).alias("counts"),
            F.sum("line_estimate").alias("total_lines"),
        )
        .select(inline("counts"), "total_lines")
        .filter(
            col("product_id").isNotNull()
            & (col("line_estimate") * one_in >= col("total_lines"))
        )
    )


def _distinct_sketch(col_name: str) -> Column:
    # Hash first to support every data type and to count empty strings, which the sketch would otherwise skip.
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), _SKETCH_BITS
    )


def _quantiles(col_name: str, quantiles: Mapping[str, float]) -> list[Column]:
    estimates = percentile_approx(
        col_name, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return [estimates[index].alias(label) for index, label in enumerate(quantiles)]
