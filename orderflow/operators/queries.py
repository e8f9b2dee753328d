"""Views of the models computed directly from a folder of source tables, without writing anything."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderflow.defaults import CLOSING_WATERMARK
from orderflow.operators import history
from orderflow.operators.lines import flagged_lines
from orderflow.operators.orders import (
    CREATE_OP,
    DELETED,
    ORDER_COLUMNS,
    current_orders,
    parse_events,
)
from orderflow.operators.relational import first_n_rows
from orderflow.sources.event_log import events_since
from orderflow.sources.raw import read_source


def parsed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return all change events with the status normalized and the timestamp parsed from either format."""
    return parse_events(read_source(spark, folder, "order_events")).select(
        "order_id",
        "store_id",
        "customer_id",
        "event_seq",
        "op",
        "status_norm",
        "event_ts_parsed",
    )


def create_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the creation time and month of each order with a create event; null if no timestamp is parseable."""
    creates = read_source(spark, folder, "order_events").filter(col("op") == CREATE_OP)
    return current_orders(creates).select("order_id", "create_ts", "create_month")


def deleted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders whose current status is ``deleted``."""
    orders = current_orders(read_source(spark, folder, "order_events"))
    return orders.filter(col("current_status") == DELETED).select(*ORDER_COLUMNS)


def orders_preview(spark: SparkSession, folder: str, count: int = 10) -> DataFrame:
    """Return the first ``count`` current orders by ID as a preview of the model."""
    orders = current_orders(read_source(spark, folder, "order_events"))
    return first_n_rows(orders.select(*ORDER_COLUMNS), ["order_id"], count)


def orders_as_of(
    spark: SparkSession, folder: str, watermark: datetime = CLOSING_WATERMARK
) -> DataFrame:
    """Return a snapshot of the orders as of ``watermark``, to reproduce a report published at that time."""
    events = events_since(
        read_source(spark, folder, "order_events"), None, until=watermark
    )
    return current_orders(events).select(*ORDER_COLUMNS)


def flagged_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned lines with a zero quantity, a zero or negative price, or an unknown product."""
    return flagged_lines(
        read_source(spark, folder, "order_items"),
        read_source(spark, folder, "products"),
    )


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per interval during which an order's status was unchanged."""
    return history.status_history(read_source(spark, folder, "order_events"))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the frequency and duration of each order status transition."""
    return history.status_transitions(read_source(spark, folder, "order_events"))
