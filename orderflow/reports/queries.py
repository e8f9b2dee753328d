"""Report queries that run directly on a folder of source tables without persisting the models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderflow.defaults import REPORT_MONTH
from orderflow.operators.catalog import deduplicate_products
from orderflow.operators.lines import (
    clean_order_items,
    aggregate_order_amounts,
    priced_lines,
    priced_lines_for_orders,
    with_catalog,
)
from orderflow.operators.orders import current_orders, with_naive_delete_status
from orderflow.reports import (
    breakdowns,
    delete_leak,
    estimates,
    reconciliation,
    revenue,
    sensitivity,
)
from orderflow.sources.raw import RawTables, read_source


def revenue_with_total(
    spark: SparkSession, folder: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Return the month's net revenue per store, with a grand total row."""
    return revenue.with_total(
        revenue.revenue_per_store(_in_scope_lines(RawTables.read(spark, folder), month))
    )


def store_category_revenue(
    spark: SparkSession, folder: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Return the month's net revenue per store and category, ranked within each store."""
    return revenue.store_category_revenue(
        _in_scope_lines_with_catalog(spark, folder, month)
    )


def revenue_with_exclusions(
    spark: SparkSession, folder: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Compare store revenue with all lines and without unknown products, bad values, inactive products or all three."""
    return revenue.compare_exclusions(
        _in_scope_lines_with_catalog(spark, folder, month)
    )


def inactive_product_revenue(
    spark: SparkSession, folder: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Return the month's revenue from inactive products alongside the total."""
    return revenue.inactive_product_revenue(
        _in_scope_lines_with_catalog(spark, folder, month)
    )


def top_products_per_store(
    spark: SparkSession, folder: str, month: date = REPORT_MONTH, count: int = 5
) -> DataFrame:
    """Return each store's top products by net revenue for the month, including ties."""
    return breakdowns.top_products(
        _in_scope_lines_with_catalog(spark, folder, month), count
    )


def daily_store_revenue(
    spark: SparkSession, folder: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Return daily and month-to-date revenue for every store in the stores table."""
    raw = RawTables.read(spark, folder)
    order_cols = ("store_id", "create_ts")
    return breakdowns.month_to_date_revenue(
        aggregate_order_amounts(_in_scope_lines(raw, month, order_cols), order_cols),
        raw.stores,
        month,
    )


def review_sample(
    spark: SparkSession, folder: str, month: date = REPORT_MONTH, count: int = 20
) -> DataFrame:
    """Return a deterministic sample of each store's reported orders for manual audit."""
    raw = RawTables.read(spark, folder)
    return breakdowns.audit_sample(
        revenue.filter_in_scope(current_orders(raw.order_events), month),
        raw.order_items,
        count,
    )


def revenue_ignoring_deletes(
    spark: SparkSession, folder: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Return the faulty monthly report that uses the stale status on delete events, for comparison."""
    return delete_leak.faulty_revenue(
        _lines_ignoring_deletes(RawTables.read(spark, folder), month)
    )


def delete_leak_reconciliation(
    spark: SparkSession, folder: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Return the revenue from deleted orders that the faulty report includes, per store."""
    return delete_leak.leaked_revenue_per_store(
        _lines_ignoring_deletes(RawTables.read(spark, folder), month)
    )


def top_category_changes(
    spark: SparkSession, folder: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Return the stores whose top category differs between the faulty and correct reports."""
    raw = RawTables.read(spark, folder)
    return delete_leak.top_category_changes(
        with_catalog(
            _lines_ignoring_deletes(raw, month), deduplicate_products(raw.products)
        )
    )


def revenue_bridge(
    spark: SparkSession, folder: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Reconcile raw line counts and revenue to the monthly report, by exclusion reason."""
    raw = RawTables.read(spark, folder)
    return reconciliation.revenue_bridge(
        raw.order_items, current_orders(raw.order_events), month
    )


def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Report how late-arriving events changed each store's monthly revenue after month-end close."""
    raw = RawTables.read(spark, folder)
    return reconciliation.revenue_restatement(
        raw.order_events, priced_lines(raw.order_items)
    )


def cleaning_rule_impact(
    spark: SparkSession, folder: str, month: date = REPORT_MONTH
) -> DataFrame:
    """Measure the error in the month's total revenue when each cleaning rule is omitted."""
    return sensitivity.cleaning_rule_impact(RawTables.read(spark, folder), month)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return every order with its gross amount, discounts, net revenue and suspect line count."""
    raw = RawTables.read(spark, folder)
    return breakdowns.order_totals(
        current_orders(raw.order_events),
        clean_order_items(raw.order_items, raw.products),
    )


def store_order_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count completed, pending, refunded, voided and deleted orders per store and month."""
    return breakdowns.order_outcomes(
        current_orders(read_source(spark, folder, "order_events"))
    )


def tenant_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly net revenue by store, state and tenant, with an overall total."""
    raw = RawTables.read(spark, folder)
    order_revenue = revenue.revenue_per_order(
        current_orders(raw.order_events), priced_lines(raw.order_items), month=None
    )
    return breakdowns.tenant_rollup(order_revenue, raw.stores)


def approx_store_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct buying customers per store and month, and per store across all months."""
    return estimates.store_customers(
        current_orders(read_source(spark, folder, "order_events"))
    )


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of completed order values per store."""
    raw = RawTables.read(spark, folder)
    return estimates.order_value_quantiles(
        current_orders(raw.order_events), priced_lines(raw.order_items)
    )


def approx_ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate ingestion lag quantiles, which indicate how long a month's metrics keep changing."""
    return estimates.ingest_lag(read_source(spark, folder, "order_events"))


def approx_heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the products on at least 0.5% of lines, where a catalog error would have the most impact."""
    return estimates.heavy_hitter_products(read_source(spark, folder, "order_items"))


def _in_scope_lines(
    raw: RawTables, month: date, order_cols: Sequence[str] = ("store_id",)
) -> DataFrame:
    orders = revenue.filter_in_scope(current_orders(raw.order_events), month)
    return priced_lines_for_orders(
        orders.select("order_id", *order_cols), raw.order_items
    )


def _in_scope_lines_with_catalog(
    spark: SparkSession, folder: str, month: date
) -> DataFrame:
    raw = RawTables.read(spark, folder)
    return with_catalog(_in_scope_lines(raw, month), deduplicate_products(raw.products))


def _lines_ignoring_deletes(raw: RawTables, month: date) -> DataFrame:
    orders = revenue.filter_in_scope(
        with_naive_delete_status(current_orders(raw.order_events)), month
    )
    return priced_lines_for_orders(
        orders.select("order_id", "store_id", "latest_op"), raw.order_items
    )
