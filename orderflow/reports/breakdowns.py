"""Drill-downs and rollups of the monthly report by order, day, product, outcome and tenant."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    get,
    grouping,
    lit,
    row_number,
    sequence,
    sha2,
    try_divide,
    when,
)

from orderflow.functions.money import zero_if_null
from orderflow.functions.timestamps import date_literal, last_day_of_month
from orderflow.operators.lines import (
    is_flagged,
    merge_duplicates,
    aggregate_order_amounts,
    parse_lines,
)
from orderflow.operators.orders import COMPLETED, DELETED, PENDING, REFUNDED, VOIDED
from orderflow.operators.relational import lookup_join, top_per_group
from orderflow.session import materialize


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return line counts and amounts for every order. Lines with null revenue are excluded from the amounts."""
    is_priced = col("net_revenue").isNotNull()
    counts = {
        "line_count": F.count("*"),
        "flagged_lines": count_if(is_flagged()),
        "unpriced_lines": count_if(~is_priced),
    }
    amounts = {
        "gross_amount": F.sum(col("quantity") * col("unit_price")),
        "discount_total": F.sum(when(is_priced, col("discount_amount"))),
        "net_revenue": F.sum("net_revenue"),
    }
    totals = lines.groupBy("order_id").agg(
        *(total.alias(name) for name, total in (counts | amounts).items())
    )
    return (
        orders.select("order_id", "store_id", "current_status", "create_month")
        .join(totals, "order_id", "left")
        .fillna(0, list(counts))
        .withColumns({name: zero_if_null(name) for name in amounts})
    )


def order_outcomes(orders: DataFrame) -> DataFrame:
    """Return order counts by current status and the refund rate for each store and month."""
    status = col("current_status")
    known_statuses = (COMPLETED, PENDING, REFUNDED, VOIDED, DELETED)
    outcomes = orders.groupBy("store_id", "create_month").agg(
        F.count("*").alias("order_count"),
        *(count_if(status == name).alias(name) for name in known_statuses),
        count_if(status.isNull() | ~status.isin(*known_statuses)).alias("other_status"),
    )
    return outcomes.withColumn(
        "refund_rate", try_divide(REFUNDED, col(COMPLETED) + col(REFUNDED))
    )


def tenant_rollup(order_revenue: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up monthly revenue to store, state, tenant and total levels, pre-aggregating by store."""
    hierarchy = ("tenant_id", "state", "store_id")
    per_store = order_revenue.groupBy("create_month", "store_id").agg(
        F.count("*").alias("order_count"), F.sum("net_revenue").alias("net_revenue")
    )
    rollup_level = sum(grouping(column) for column in hierarchy)
    return (
        per_store.join(stores, "store_id", "left")
        .groupingSets(
            [("create_month", *hierarchy[:depth]) for depth in range(4)],
            "create_month",
            *hierarchy,
        )
        .agg(
            get(lit(["store", "state", "tenant", "total"]), rollup_level).alias(
                "level"
            ),
            F.sum("order_count").alias("order_count"),
            F.sum("net_revenue").alias("net_revenue"),
        )
        .select("create_month", "level", *hierarchy, "order_count", "net_revenue")
    )


def daily_revenue(
    order_revenue: DataFrame, stores: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return daily order counts and revenue for all ``stores`` over a date range, zero-filling days without sales."""
    days = explode(sequence(date_literal(first_day), date_literal(last_day))).alias(
        "sales_date"
    )
    sales = order_revenue.groupBy(
        "store_id", col("create_ts").cast("date").alias("sales_date")
    ).agg(F.count("*").alias("order_count"), F.sum("net_revenue").alias("net_revenue"))
    return (
        stores.select("store_id", days)
        .join(sales, ["store_id", "sales_date"], "left")
        .fillna(0, ["order_count"])
        .withColumn("net_revenue", zero_if_null("net_revenue"))
    )


def month_to_date_revenue(
    order_revenue: DataFrame, stores: DataFrame, month: date
) -> DataFrame:
    """Return :func:`daily_revenue` for one month with each store's running total."""
    running_window = Window.partitionBy("store_id").orderBy("sales_date")
    daily_sales = daily_revenue(
        order_revenue, stores, month.replace(day=1), last_day_of_month(month)
    )
    return daily_sales.withColumn(
        "month_to_date", F.sum("net_revenue").over(running_window)
    )


def top_products(in_scope_lines: DataFrame, count: int) -> DataFrame:
    """Return each store's top ``count`` products by net revenue, including ties."""
    sales = (
        in_scope_lines.filter(col("product_id").isNotNull())
        .groupBy("store_id", "product_id", "category")
        .agg(
            F.sum(when(col("net_revenue").isNotNull(), col("quantity"))).alias("units"),
            F.sum("net_revenue").alias("product_revenue"),
        )
        .filter(col("product_revenue").isNotNull())
    )
    return top_per_group(sales, ["store_id"], "product_revenue", "revenue_rank", count)


def sample_orders(population: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` orders per store, ranked by the SHA-256 hash of their id for reproducibility."""
    sample_rank = row_number().over(
        Window.partitionBy("store_id").orderBy(sha2("order_id", 256))
    )
    sample = population.withColumn("draw_no", sample_rank.cast("bigint")).filter(
        col("draw_no") <= size
    )
    store_counts = population.groupBy("store_id").agg(
        F.count("*").alias("store_orders")
    )
    return lookup_join(sample, store_counts, "store_id", nulls_match=True)


def audit_sample(orders: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """Sample ``orders`` that have lines, with amounts for manual verification. Only sampled lines are cleaned."""
    population = orders.select("order_id", "store_id").join(
        items.select("order_id").distinct(), "order_id"
    )
    sample = materialize(sample_orders(population, size), "audit-sample")
    lines = merge_duplicates(
        parse_lines(lookup_join(items, sample, "order_id", "left_semi"))
    )
    return sample.join(aggregate_order_amounts(lines), "order_id")
