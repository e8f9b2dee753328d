"""Daily revenue forecasting per store.

A single store's daily revenue is too noisy to estimate weekly seasonality or trend. Both are pooled
across all stores, and each store contributes only its recent share and its own weekday adjustment.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    greatest,
    least,
    lit,
    percentile,
    regr_slope,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from orderflow.functions.timestamps import date_literal
from orderflow.session import materialize

# Half-life of the exponential decay used to estimate a store's recent share.
_HALF_LIFE_DAYS = 42

# Shrinkage prior: the number of orders on a weekday at which a store's own seasonality gets 50% weight.
_SEASONALITY_PRIOR_ORDERS = 300

# Daily revenue is clipped to these per-store quantiles to limit outliers such as bulk orders.
_CLIP_QUANTILES = (0.01, 0.99)


def forecast_revenue(daily: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the rows of :func:`daily_revenue` on or after ``cutoff``, using only earlier days.

    Each window partition is bounded by one store's calendar days, regardless of order volume.
    """
    daily = materialize(_with_history(daily, cutoff), "store-days")
    store_window = Window.partitionBy("store_id")
    weekday_window = Window.partitionBy("store_id", "weekday")
    share = _ratio_to_chain(
        store_window, weight=F.pow(2.0, col("day") / _HALF_LIFE_DAYS)
    )
    seasonality = try_divide(
        _ratio_to_chain(weekday_window), _ratio_to_chain(store_window)
    )
    n_orders = F.sum("past_orders").over(weekday_window)
    smoothed_seasonality = 1 + (seasonality - 1) * n_orders / (
        n_orders + _SEASONALITY_PRIOR_ORDERS
    )
    forecast = coalesce(
        col("chain") * share * coalesce(smoothed_seasonality, lit(1.0)), lit(0.0)
    )
    return (
        daily.withColumn("chain", _chain_baseline_revenue(daily))
        .withColumn("forecast", F.round(forecast, 2))
        .filter(col("day") >= 0)
        .select(
            "store_id",
            "sales_date",
            col("net_revenue").alias("actual_revenue"),
            "forecast",
        )
    )


def _with_history(daily: DataFrame, cutoff: date) -> DataFrame:
    """Index days relative to the cutoff. ``past_revenue`` and ``past_orders`` are null on or after the cutoff."""
    day_offset = datediff("sales_date", date_literal(cutoff))
    revenue = when(day_offset < 0, col("net_revenue").cast("double"))
    low, high = (
        percentile(revenue, quantile).over(Window.partitionBy("store_id"))
        for quantile in _CLIP_QUANTILES
    )
    return daily.withColumns(
        {
            "day": day_offset,
            "weekday": weekday("sales_date"),
            "past_revenue": when(day_offset < 0, least(greatest(revenue, low), high)),
            "past_orders": when(day_offset < 0, col("order_count")),
        }
    )


def _chain_baseline_revenue(daily: DataFrame) -> Column:
    """Estimate an average store's daily revenue: the weekday mean, adjusted by the chain-wide growth rate."""
    weekday_stats = (
        daily.filter(col("day") < 0)
        .groupBy("weekday")
        .agg(
            avg("past_revenue").alias("mean"),
            avg("day").alias("middle"),
            zeroifnull(regr_slope("past_revenue", "day")).alias("slope"),
        )
        .collect()
    )
    weekly_revenue = sum(row.mean for row in sorted(weekday_stats))
    growth_rate = (
        sum(row.slope for row in sorted(weekday_stats)) / weekly_revenue
        if weekly_revenue
        else 0.0
    )
    # Linear extrapolation from a short or noisy history is unstable, so cap the adjustment at 50% of the mean.
    weekday_baselines = (
        when(
            col("weekday") == row.weekday,
            row.mean * (1 + _clip_change(growth_rate * (col("day") - row.middle))),
        )
        for row in weekday_stats
    )
    return coalesce(*weekday_baselines, lit(0.0))


def _clip_change(change: Column) -> Column:
    return least(greatest(change, lit(-0.5)), lit(0.5))


def _ratio_to_chain(window: WindowSpec, weight: Column | float = 1.0) -> Column:
    expected = when(col("day") < 0, col("chain"))
    return try_divide(
        F.sum(weight * col("past_revenue")).over(window),
        F.sum(weight * expected).over(window),
    )
