"""Entry points that train and apply the models on a folder of source tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderflow.defaults import CLOSING_WATERMARK, HISTORY_START, REPORT_MONTH
from orderflow.learning import categories
from orderflow.learning.anomalies import suspect_figures
from orderflow.learning.forecast import forecast_revenue
from orderflow.learning.reversals import reversal_risk
from orderflow.operators.catalog import deduplicate_products
from orderflow.operators.lines import priced_lines
from orderflow.operators.orders import current_orders
from orderflow.reports.breakdowns import daily_revenue
from orderflow.reports.revenue import revenue_per_order
from orderflow.sources.layers import CATEGORY_SUGGESTIONS, SUSPECT_FIGURES
from orderflow.sources.raw import RawTables
from orderflow.sources.warehouse import Warehouse


def suggest_categories(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write a suggested category for every product for manual review. The catalog is not modified."""
    catalog = deduplicate_products(RawTables.read(spark, folder).products)
    return Warehouse(spark, target).store(
        CATEGORY_SUGGESTIONS, categories.suggest_categories(catalog)
    )


def order_reversal_risk(
    spark: SparkSession, folder: str, cutoff: date = REPORT_MONTH
) -> DataFrame:
    """Predict the probability that each order created on or after ``cutoff`` is refunded, voided or deleted."""
    raw = RawTables.read(spark, folder)
    return reversal_risk(
        current_orders(raw.order_events), priced_lines(raw.order_items), cutoff
    )


def store_revenue_forecast(
    spark: SparkSession,
    folder: str,
    start: date = HISTORY_START,
    cutoff: date = CLOSING_WATERMARK.date(),
    days: int = 14,
) -> DataFrame:
    """Return each store's forecast and actual daily revenue from ``cutoff`` on, trained on history since ``start``."""
    raw = RawTables.read(spark, folder)
    order_revenue = revenue_per_order(
        current_orders(raw.order_events), priced_lines(raw.order_items), month=None
    )
    return forecast_revenue(
        daily_revenue(order_revenue, raw.stores, start, cutoff + timedelta(days - 1)),
        cutoff,
    )
