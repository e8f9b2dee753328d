"""Ingestion and partitioning jobs over a folder of source tables.

Jobs that write tables use the warehouse at ``target``, or a new one in the shared folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from orderflow.defaults import CLOSING_WATERMARK
from orderflow.session import materialize
from orderflow.sources import event_log
from orderflow.sources.layers import BRONZE
from orderflow.sources.raw import read_source
from orderflow.sources.schemas import SOURCES
from orderflow.sources.validation import infer_types, validate_lines, rejected_lines
from orderflow.sources.warehouse import Warehouse


def events_since_watermark(
    spark: SparkSession,
    folder: str,
    watermark: datetime = CLOSING_WATERMARK,
    target: str | None = None,
) -> DataFrame:
    """Return the events ingested after the stored watermark, initially ``watermark``, and advance it past them."""
    warehouse = Warehouse(spark, target)
    event_log.save_watermark(warehouse, event_log.PULL_WATERMARK, watermark)
    event_log.file_by_day(
        warehouse, read_source(spark, folder, "order_events"), watermark
    )
    return event_log.pull_new_events(
        warehouse,
        event_log.read_days_from_watermark(warehouse, event_log.PULL_WATERMARK),
    )


def partition_log_by_ingest_date(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the event log partitioned by ingestion date, and return statistics for each partition."""
    events = event_log.write_by_ingest_date(
        Warehouse(spark, target), read_source(spark, folder, "order_events")
    )
    return events.groupBy("ingest_date").agg(
        count("*").alias("event_count"),
        count_distinct("order_id").alias("order_count"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def partition_log_by_order(
    spark: SparkSession, folder: str, buckets: int = 16, target: str | None = None
) -> DataFrame:
    """Append the event log to a table bucketed by order, and return each order's bucket and event statistics."""
    events = event_log.append_by_order(
        Warehouse(spark, target), read_source(spark, folder, "order_events"), buckets
    )
    return events.groupBy("order_id", "bucket").agg(
        count("*").alias("event_count"), F.max("event_seq").alias("last_event_seq")
    )
