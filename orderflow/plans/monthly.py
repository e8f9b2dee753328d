"""Monthly batch job that loads four CSV exports and writes the models and both store reports."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from orderflow.operators.orders import COMPLETED, DELETED, with_naive_delete_status
from orderflow.operators.pruning import bloom_semi_join
from orderflow.operators.relational import lookup_join
from orderflow.plans.steps import (
    LineSummary,
    write_bronze,
    write_silver,
    summarize_lines,
)
from orderflow.reports.delete_leak import faulty_revenue
from orderflow.reports.revenue import (
    counted_lines,
    revenue_per_order,
    filter_in_scope,
    revenue_per_store,
    top_categories,
)
from orderflow.session import run_concurrently
from orderflow.sources.layers import (
    BRONZE,
    LINES,
    ORDERS,
    STORE_REVENUE,
    TOP_CATEGORIES,
)
from orderflow.sources.raw import RawTables, read_bronze
from orderflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MonthlyRun:
    """The result of a monthly run. ``reports`` holds each store's top categories, revenue and faulty revenue."""

    reports: DataFrame
    raw_rows: dict[str, int]
    orders: int
    deleted_orders: int
    lines: LineSummary


def run_month(
    warehouse: Warehouse,
    source: str,
    month: date,
    status: str = COMPLETED,
    replace: bool = False,
) -> MonthlyRun:
    """Load the CSV exports in ``source`` and publish raw tables, models and reports in one transaction."""
    spark = warehouse.spark
    if not replace:
        warehouse.require_absent(
            [*BRONZE.values(), ORDERS, LINES, STORE_REVENUE, TOP_CATEGORIES]
        )
    with warehouse.transaction():
        raw_row_counts = write_bronze(
            warehouse, RawTables.from_csv(spark, source), replace
        )
        bronze = read_bronze(warehouse)
        orders, lines = write_silver(warehouse, bronze)
        revenue, category_report, order_counts, line_summary = run_concurrently(
            spark,
            partial(store_revenue_report, warehouse, month, status),
            partial(store_category_report, warehouse, month, status),
            orders.agg(count("*"), count_if(col("current_status") == DELETED)).first,
            partial(summarize_lines, bronze.order_items, lines),
        )
    log.info("%s: %d orders, %d deleted", ORDERS, *order_counts)
    reports = category_report
    naive_orders = with_naive_delete_status(orders)
    naive_revenue = faulty_revenue(
        revenue_per_order(
            naive_orders,
            _prefilter_lines(warehouse, naive_orders, month, status),
            month,
            status,
        )
    )
    for report in (revenue, naive_revenue):
        reports = lookup_join(reports, report, "store_id", "left", nulls_match=True)
    return MonthlyRun(reports, raw_row_counts, *order_counts, line_summary)


def store_revenue_report(
    warehouse: Warehouse, month: date, status: str = COMPLETED
) -> DataFrame:
    """Compute net revenue per store from the stored models and write the report."""
    orders = warehouse.read(ORDERS)
    order_revenue = revenue_per_order(
        orders, _prefilter_lines(warehouse, orders, month, status), month, status
    )
    return warehouse.store(STORE_REVENUE, revenue_per_store(order_revenue))


def store_category_report(
    warehouse: Warehouse, month: date, status: str = COMPLETED
) -> DataFrame:
    """Compute the top categories per store from the stored models and write the report."""
    orders = warehouse.read(ORDERS)
    revenue_lines = counted_lines(
        orders, _prefilter_lines(warehouse, orders, month, status), month, status
    )
    return warehouse.store(TOP_CATEGORIES, top_categories(revenue_lines))


def _prefilter_lines(
    warehouse: Warehouse, orders: DataFrame, month: date, status: str
) -> DataFrame:
    """Bloom-filter the stored lines to in-scope orders to avoid shuffling other months. May keep false positives."""
    return bloom_semi_join(
        warehouse.read(LINES), filter_in_scope(orders, month, status).select("order_id")
    )
