"""Monthly revenue reports.

Each takes an ``in_scope_df``: the lines that :func:`counted_lines` selects from the two models, or
the rows that :func:`filter_in_scope` selects from the fact table. Reports that need no line-level
detail also accept the much smaller output of :func:`revenue_per_order`.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from orderflow.functions.money import sum_or_zero
from orderflow.functions.timestamps import month_literal
from orderflow.operators.lines import VALUE_FLAGS, aggregate_order_amounts
from orderflow.operators.orders import COMPLETED
from orderflow.operators.relational import (
    any_true,
    aggregate_by_label,
    rank_in_group,
    top_per_group,
    union_all,
)
from orderflow.operators.skew import skew_join_parts

EXCLUSIONS = ("orphan", "bad_value", "inactive")
EXCLUSION_CHOICES = {
    "none": (),
    **{name: (name,) for name in EXCLUSIONS},
    "all": EXCLUSIONS,
}


def filter_in_scope(
    df: DataFrame, month: date | None, status: str = COMPLETED
) -> DataFrame:
    """Filter orders or fact rows by current ``status`` and creation ``month`` (any non-null month if ``None``).

    Because the current status is used, a later refund removes an order from the month it was created in.
    """
    create_month = col("create_month")
    in_month = (
        create_month.isNotNull()
        if month is None
        else create_month == month_literal(month)
    )
    return df.filter(in_month & (col("current_status") == status))


def counted_lines(
    orders: DataFrame, lines: DataFrame, month: date | None, status: str = COMPLETED
) -> DataFrame:
    """Return the lines of in-scope orders, joined with their order columns."""
    return union_all(
        skew_join_parts(lines, filter_in_scope(orders, month, status), "order_id")
    )


def revenue_per_order(
    orders: DataFrame, lines: DataFrame, month: date | None, status: str = COMPLETED
) -> DataFrame:
    """Return in-scope orders with their line count and net revenue. Orders without lines are dropped."""
    return filter_in_scope(orders, month, status).join(
        aggregate_order_amounts(lines), "order_id"
    )


def revenue_per_store(in_scope_df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Sum net revenue per store. Flagged lines and inactive products are included unless listed in ``exclude``."""
    return (
        in_scope_df.filter(~is_excluded(exclude))
        .groupBy("store_id")
        .agg(F.sum("net_revenue").alias("net_revenue"))
    )


def with_total(per_store: DataFrame) -> DataFrame:
    """Append a grand total row to :func:`revenue_per_store`. Unlike ``rollup``, this emits one for an empty month."""
    total = per_store.agg(
        lit(True).alias("is_total"), F.sum("net_revenue").alias("net_revenue")
    )
    return per_store.select(lit(False).alias("is_total"), "*").unionByName(
        total, allowMissingColumns=True
    )


def store_category_revenue(in_scope_df: DataFrame) -> DataFrame:
    """Return net revenue per store and category, ranked within each store."""
    return rank_in_group(
        _category_sums(in_scope_df, ["store_id"]),
        ["store_id"],
        "category_revenue",
        "revenue_rank",
    )


def top_categories(
    in_scope_df: DataFrame, per: Sequence[str] = ("store_id",)
) -> DataFrame:
    """Return the top category by net revenue in each group (each store by default), including ties."""
    return top_per_group(
        _category_sums(in_scope_df, per), per, "category_revenue", "place"
    ).drop("place")


def is_excluded(exclusions: Iterable[str]) -> Column:
    """Return whether a line matches any of the named :data:`EXCLUSIONS`. A null flag never excludes a line."""
    rules = {
        "orphan": col("is_orphan_product"),
        "bad_value": any_true(map(col, VALUE_FLAGS)),
        "inactive": ~col("is_active"),
    }
    if unknown := set(exclusions) - set(rules):
        raise ValueError(
            f"unknown exclusions {sorted(unknown)}; choose from {EXCLUSIONS}"
        )
    return any_true(rules[name] for name in exclusions)


def compare_exclusions(
    in_scope_df: DataFrame, choices: Mapping[str, Sequence[str]] = EXCLUSION_CHOICES
) -> DataFrame:
    """Compute revenue per store for each named set of exclusions, in a single pass over the lines."""

    def build_metrics(excluded: Column) -> dict[str, Column]:
        return {
            "lines_kept": count_if(~excluded),
            "lines_excluded": count_if(excluded),
            "net_revenue": F.sum(when(~excluded, col("net_revenue"))),
        }

    metrics = {
        name: build_metrics(is_excluded(exclusions))
        for name, exclusions in choices.items()
    }
    return aggregate_by_label(in_scope_df, "exclusion", metrics, per=["store_id"])


def inactive_product_revenue(in_scope_df: DataFrame) -> DataFrame:
    """Return line counts and revenue for inactive products and overall. Unknown products do not count as inactive."""
    is_inactive = is_excluded(["inactive"])
    return in_scope_df.agg(
        count_if(is_inactive).alias("inactive_lines"),
        sum_or_zero(when(is_inactive, col("net_revenue"))).alias("inactive_revenue"),
        count("*").alias("total_lines"),
        sum_or_zero("net_revenue").alias("total_revenue"),
    )


def _category_sums(in_scope_df: DataFrame, per: Sequence[str]) -> DataFrame:
    return in_scope_df.groupBy(*per, "category").agg(
        F.sum("net_revenue").alias("category_revenue")
    )
