"""Anomaly detection for monthly metrics that look plausible but deviate from their store's history.

Every metric is a ratio: store revenue to total revenue, category revenue to store revenue, or faulty
lines to all lines. These ratios are stable under seasonality and growth, so one test covers them all.
The fact table is scanned once; every later window and collected list is bounded by calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    nullif,
    percentile,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from orderflow.functions.money import sum_or_zero
from orderflow.functions.timestamps import truncate_to_month
from orderflow.operators.lines import is_flagged
from orderflow.operators.orders import COMPLETED, REVERSED_STATUSES
from orderflow.operators.relational import (
    explode_labelled_rows,
    lookup_join,
    union_with_labels,
)
from orderflow.session import materialize

_SERIES_KEY = ("store_id", "figure", "category")

# With fewer stores than this, a single outlier could determine the median.
_MIN_PEERS = 3

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# The variance of the sample median, relative to that of the mean for the same sample size.
_MEDIAN_VARIANCE_FACTOR = 1.57


def suspect_figures(
    fact: DataFrame,
    threshold: float = 4.0,
    history_months: int = 6,
    min_months: int = 2,
) -> DataFrame:
    """Return the fact table's monthly metrics whose absolute z-score (``score``) is at least ``threshold``.

    ``observed`` is the ratio's numerator, and ``expected`` is the value implied by ``usual_share``.
    ``peak_date`` is the most anomalous day, and ``basis`` identifies the source of the baseline:

    - ``history``: the median of the store's previous ``history_months``, requiring at least ``min_months``.
      Months are weighted by trading days, so neither an outlier nor a sparse month sets the baseline.
    - ``peers``: the median of all stores in the same month, for stores with insufficient history.
    - ``none``: no baseline, e.g. revenue in the first months. These metrics have no score and are
      returned unless zero, so that an unchecked metric is not mistaken for one that passed.
    """
    monthly = _with_historical_baseline(
        _aggregate_monthly(_compute_daily_metrics(fact, reach=history_months)),
        history_months,
    )
    monthly = _with_peer_stats(materialize(monthly, "monthly-figures"))
    has_history = col("months_learned") >= min_months
    # Stores differ in size, so their shares of total revenue are not comparable.
    has_peers = (col("figure") != "revenue") & (col("peers") >= _MIN_PEERS)
    monthly = monthly.withColumns(
        {
            "basis": when(has_history, "history")
            .when(has_peers, "peers")
            .otherwise("none"),
            "usual_share": when(has_history, col("usual_share")).when(
                has_peers, col("quartiles")[1]
            ),
        }
    )
    # A store with no past faults has no measured noise. Fall back to the median store's, then to Poisson noise.
    noise = coalesce(
        nullif(greatest("usual_noise", "typical_noise"), lit(0.0)), lit(1.0)
    )

    observed = col("observed")
    expected = col("usual_share") * col("whole")
    sampling_variance = noise * (F.abs(observed) + F.abs(expected)) / 2
    baseline_variance = (
        sampling_variance
        * _MEDIAN_VARIANCE_FACTOR
        * F.abs("whole")
        / col("whole_learned")
    )
    peer_variance = (
        (col("quartiles")[2] - col("quartiles")[0]) / _NORMAL_IQR * col("whole")
    ) ** 2
    variance = sampling_variance + when(has_history, baseline_variance).otherwise(
        peer_variance
    )
    z_score = (observed - expected) / sqrt(greatest(variance, lit(1.0)))
    return monthly.filter(coalesce(F.abs(z_score) >= threshold, observed != 0)).select(
        "create_month",
        *_SERIES_KEY,
        "basis",
        F.round(observed, 2).alias("observed"),
        F.round(expected, 2).alias("expected"),
        F.round("share", 6).alias("share"),
        F.round("usual_share", 6).alias("usual_share"),
        F.round(z_score, 2).alias("score"),
        when(z_score < 0, col("lowest_day"))
        .otherwise(col("highest_day"))
        .alias("peak_date"),
    )


def _compute_daily_metrics(fact: DataFrame, reach: int) -> DataFrame:
    """Compute each metric's numerator (``part``) and denominator (``whole``) per store and day."""
    status = col("current_status")
    fault_conditions = {
        "flagged_lines": is_flagged(),
        "unpriced_lines": col("net_revenue").isNull(),
        "imputed_discounts": col("is_discount_imputed"),
        "reversed_lines": status.isin(*REVERSED_STATUSES),
    }
    category_daily = materialize(
        fact.filter(col("create_month").isNotNull())
        .groupBy(
            "store_id", "category", col("create_ts").cast("date").alias("sales_date")
        )
        .agg(
            sum_or_zero(when(status == COMPLETED, col("net_revenue"))).alias("revenue"),
            count("*").alias("lines"),
            *(
                count_if(condition).alias(name)
                for name, condition in fault_conditions.items()
            ),
        ),
        "category-days",
    )
    sums = (F.sum(name).alias(name) for name in ("revenue", "lines", *fault_conditions))
    store_daily = category_daily.groupBy("store_id", "sales_date").agg(*sums)
    fault_rates = explode_labelled_rows(
        "figure", {name: _ratio_columns(name, "lines") for name in fault_conditions}
    )
    shares = {
        "category_revenue": _compute_revenue_shares(
            category_daily, "category", ["store_id"], reach
        ),
        "revenue": _compute_revenue_shares(
            store_daily, "store_id", [], reach
        ).withColumn("category", lit(None).cast("string")),
    }
    return union_with_labels(shares, "figure").unionByName(
        store_daily.select("store_id", "sales_date", fault_rates),
        allowMissingColumns=True,
    )


def _compute_revenue_shares(
    sales: DataFrame, member_col: str, group_cols: list[str], reach: int
) -> DataFrame:
    """Return daily revenue per ``member_col`` value alongside the total for its ``group_cols`` group.

    Within ``reach`` months of a member's sales, its missing days in the group's calendar are
    zero-filled, so that a category that suddenly appears or disappears is also detected.
    """
    month = truncate_to_month(col("sales_date"))
    totals = sales.groupBy(*group_cols, "sales_date").agg(
        F.sum("revenue").alias("total")
    )
    calendars = totals.groupBy(*group_cols, month.alias("month")).agg(
        collect_list(struct("sales_date", "total")).alias("days")
    )
    nearby_months = explode(
        array(*(add_months("month", offset) for offset in range(-reach, reach + 1)))
    )
    members = (
        sales.select(*group_cols, member_col, month.alias("month"))
        .withColumn("month", nearby_months)
        .distinct()
    )
    daily = lookup_join(
        members, calendars, [*group_cols, "month"], nulls_match=True
    ).select(*group_cols, member_col, inline("days"))
    join_keys = [*group_cols, member_col, "sales_date"]
    daily = lookup_join(daily, sales, join_keys, "left", nulls_match=True)
    return daily.withColumns(_ratio_columns("revenue", "total")).select(
        *join_keys, "part", "whole"
    )


def _ratio_columns(numerator: str, denominator: str) -> dict[str, Column]:
    return {
        "part": zeroifnull(numerator).cast("double"),
        "whole": col(denominator).cast("double"),
    }


def _aggregate_monthly(daily: DataFrame) -> DataFrame:
    """Aggregate each metric by month. ``noise`` is the daily variance per unit of the numerator."""
    month_window = Window.partitionBy(*_SERIES_KEY, "create_month")
    share = try_divide(
        F.sum("part").over(month_window), F.sum("whole").over(month_window)
    )
    df = daily.withColumn("create_month", truncate_to_month(col("sales_date")))
    df = df.withColumn("excess", col("part") - share * col("whole"))
    residual_sort_key = struct(F.round("excess", 2), "sales_date")
    return df.groupBy(*_SERIES_KEY, "create_month").agg(
        count_if(col("whole") > 0).alias("days"),
        F.sum("part").alias("observed"),
        F.sum("whole").alias("whole"),
        try_divide(F.sum("part"), F.sum("whole")).alias("share"),
        try_divide(F.sum(col("excess") * col("excess")), F.sum(F.abs("part"))).alias(
            "noise"
        ),
        F.max(residual_sort_key)["sales_date"].alias("highest_day"),
        F.min(residual_sort_key)["sales_date"].alias("lowest_day"),
    )


def _with_historical_baseline(monthly: DataFrame, history_months: int) -> DataFrame:
    """Add the baseline share and noise from the preceding months, and the sample sizes they are based on."""
    month_number = 12 * year("create_month") + F.month("create_month")
    lookback = (
        Window.partitionBy(*_SERIES_KEY)
        .orderBy(month_number)
        .rangeBetween(-history_months, -1)
    )

    def null_if_inactive(name: str) -> Column:
        return when(col("whole") > 0, col(name))

    return monthly.withColumns(
        {
            "months_learned": count(null_if_inactive("share")).over(lookback),
            "whole_learned": F.sum(null_if_inactive("whole")).over(lookback),
            "usual_share": percentile(null_if_inactive("share"), 0.5, col("days")).over(
                lookback
            ),
            # Weight by degrees of freedom, since a single day gives no variance estimate.
            "usual_noise": percentile(
                null_if_inactive("noise"), 0.5, greatest(col("days") - 1, lit(0))
            ).over(lookback),
        }
    )


def _with_peer_stats(monthly: DataFrame) -> DataFrame:
    """Add each month's median noise across stores, number of ``peers`` and ``quartiles`` of their shares."""
    store_noise = coalesce("usual_noise", when(col("days") > 1, col("noise")))
    median_noise = monthly.groupBy("figure", "create_month").agg(
        percentile_approx(store_noise, 0.5).alias("typical_noise")
    )
    peer_keys = ["figure", "category", "create_month"]
    peer_stats = (
        monthly.filter(col("whole") > 0)
        .groupBy(*peer_keys)
        .agg(
            count("*").alias("peers"),
            percentile_approx("share", [0.25, 0.5, 0.75]).alias("quartiles"),
        )
    )
    monthly = lookup_join(monthly, median_noise, ["figure", "create_month"])
    return lookup_join(monthly, peer_stats, peer_keys, "left", nulls_match=True)
