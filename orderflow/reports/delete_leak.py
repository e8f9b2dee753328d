"""Reports on the revenue impact of using the stale status on delete events.

POS terminals leave the previous status on a delete, so a naive model counts deleted orders as
completed. The totals still look plausible, which is why these comparisons exist. Each takes
``naive_lines``, the lines that such a model includes, with their order's ``store_id`` and ``latest_op``.
These are a superset of the lines in the correct report, so one pass computes both results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    lit,
    sort_array,
    when,
)

from orderflow.functions.money import sum_or_zero
from orderflow.operators.orders import DELETE_OP
from orderflow.reports.revenue import revenue_per_store, top_categories


def faulty_revenue(naive_lines: DataFrame) -> DataFrame:
    """Return the monthly revenue report as computed by the naive model."""
    return revenue_per_store(naive_lines).withColumnRenamed(
        "net_revenue", "buggy_revenue"
    )


def leaked_revenue_per_store(naive_lines: DataFrame) -> DataFrame:
    """Compare naive and correct revenue per store, and count the deleted orders that cause the difference."""
    revenue = col("net_revenue")
    return naive_lines.groupBy("store_id").agg(
        sum_or_zero(revenue).alias("buggy_revenue"),
        sum_or_zero(when(~_is_leaked(), revenue)).alias("net_revenue"),
        sum_or_zero(when(_is_leaked(), revenue)).alias("leaked_revenue"),
        count_distinct(when(_is_leaked(), col("order_id"))).alias("leaked_orders"),
    )


def top_category_changes(naive_lines: DataFrame) -> DataFrame:
    """Return stores whose top categories differ between the naive run (before) and the correct one (after)."""
    category_totals = naive_lines.groupBy(
        "store_id", "category", _is_leaked().alias("is_leaked")
    ).agg(F.sum("net_revenue").alias("net_revenue"))
    runs = when(col("is_leaked"), lit(["before"])).otherwise(lit(["before", "after"]))
    top_per_run = top_categories(
        category_totals.withColumn("run", explode(runs)), per=["store_id", "run"]
    )

    def collect_categories(run: str) -> Column:
        return sort_array(collect_list(when(col("run") == run, col("category")))).alias(
            f"winners_{run}"
        )

    comparison = top_per_run.groupBy("store_id").agg(
        collect_categories("before"), collect_categories("after")
    )
    return comparison.filter(col("winners_before") != col("winners_after"))


def _is_leaked() -> Column:
    return col("latest_op") == DELETE_OP
