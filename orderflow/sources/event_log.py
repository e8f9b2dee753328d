"""Incremental change log reads by high-water mark, and partition layouts that make them efficient.

A watermark here is an ingestion timestamp. Unlike a streaming event-time watermark, it never drops
late data: an event for a year-old order is pulled whenever it arrives.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from orderflow.functions.timestamps import date_literal, timestamp_literal
from orderflow.session import empty_dataframe
from orderflow.sources.schemas import ORDER_EVENTS
from orderflow.sources.warehouse import Warehouse

PULLED_EVENTS = "log/pulled_events"
LOG_BY_DAY = "log/events_by_ingest_date"
LOG_BY_ORDER = "log/events_by_order"
PULL_WATERMARK = "pull_mark"

_BUCKET_COUNT = "order_buckets"
_FILED_FROM = "filed_from"
_FILED_UNTIL = "filed_until"


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read a Parquet change log, including the ``ingest_date`` partition column if present."""
    return spark.read.schema(ORDER_EVENTS).parquet(folder)


def read_watermark(warehouse: Warehouse, name: str) -> datetime | None:
    """Return the stored watermark, or ``None`` before the first run."""
    watermark = warehouse.note(name)
    return datetime.fromisoformat(watermark) if watermark else None


def save_watermark(warehouse: Warehouse, name: str, watermark: datetime | None) -> None:
    """Advance a watermark. Passing ``None`` (the maximum ingestion time of an empty batch) leaves it unchanged."""
    if watermark is not None:
        warehouse.set_note(
            name,
            max(watermark, read_watermark(warehouse, name) or watermark).isoformat(),
        )


def events_since(
    log: DataFrame, watermark: datetime | None, until: datetime | None = None
) -> DataFrame:
    """Return events ingested after ``watermark`` and up to ``until`` inclusive, pruning date partitions if present."""
    if "ingest_date" in log.columns:
        start_date = (watermark or datetime.min).date()
        end_date = (until or datetime.max).date()
        log = log.filter(
            col("ingest_date").between(date_literal(start_date), date_literal(end_date))
        )
    if watermark is not None:
        log = log.filter(col("ingested_at") > timestamp_literal(watermark))
    if until is not None:
        log = log.filter(col("ingested_at") <= timestamp_literal(until))
    return log.drop("ingest_date")


def pull_new_events(warehouse: Warehouse, log: DataFrame) -> DataFrame:
    """Append and return the events after the stored watermark, which advances only once the write succeeds."""
    with warehouse.transaction():
        new_events = warehouse.append(
            PULLED_EVENTS, events_since(log, read_watermark(warehouse, PULL_WATERMARK))
        )
        save_watermark(warehouse, PULL_WATERMARK, _max_ingested_at(new_events))
    return new_events


def write_by_ingest_date(
    warehouse: Warehouse, log: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Write the log partitioned by ingestion date, or overwrite only the partitions for the given ``days``."""
    with warehouse.transaction():
        if days is None:
            warehouse.set_note(_FILED_FROM, None)
            warehouse.set_note(_FILED_UNTIL, None)
            stored_log = warehouse.store(
                LOG_BY_DAY, _partition_by_ingest_date(log), "ingest_date"
            )
        else:
            log = log.filter(
                col("ingested_at").cast("date").isin([*map(date_literal, days)])
            )
            warehouse.replace_partitions(
                LOG_BY_DAY, _partition_by_ingest_date(log), days
            )
            stored_log = warehouse.read(LOG_BY_DAY)
        save_watermark(warehouse, _FILED_UNTIL, _max_ingested_at(log))
    return stored_log


def file_by_day(
    warehouse: Warehouse, log: DataFrame, since: datetime | None = None
) -> None:
    """Append events ingested after ``since`` to the date-partitioned log, skipping the time range already loaded."""
    low_watermark = (
        read_watermark(warehouse, _FILED_FROM) if warehouse.has(LOG_BY_DAY) else since
    )
    new_events = events_since(
        log, read_watermark(warehouse, _FILED_UNTIL) or low_watermark
    )
    if low_watermark and (since is None or since < low_watermark):
        new_events = new_events.union(events_since(log, since, until=low_watermark))
        low_watermark = since
    with warehouse.transaction():
        warehouse.append(
            LOG_BY_DAY,
            _partition_by_ingest_date(new_events.select(ORDER_EVENTS.names)),
            "ingest_date",
        )
        warehouse.set_note(_FILED_FROM, low_watermark and low_watermark.isoformat())
        save_watermark(warehouse, _FILED_UNTIL, _max_ingested_at(new_events))


def read_days_from_watermark(warehouse: Warehouse, watermark_name: str) -> DataFrame:
    """Read the date-partitioned log, pruning partitions before the watermark's date."""
    if not warehouse.has(LOG_BY_DAY):
        return empty_dataframe(warehouse.spark, ORDER_EVENTS)
    return warehouse.read_from(
        LOG_BY_DAY, (read_watermark(warehouse, watermark_name) or datetime.min).date()
    )


def append_by_order(warehouse: Warehouse, events: DataFrame, buckets: int) -> DataFrame:
    """Append events to a log that is hash-partitioned by order ID into ``buckets`` partitions."""
    stored_buckets = warehouse.note(_BUCKET_COUNT, buckets)
    if stored_buckets != buckets:
        raise ValueError(f"the stored log has {stored_buckets} buckets, not {buckets}")
    with warehouse.transaction():
        warehouse.append(
            LOG_BY_ORDER,
            _rebalance_by_partition(
                events, "bucket", _bucket(col("order_id"), buckets)
            ),
            "bucket",
        )
        warehouse.set_note(_BUCKET_COUNT, buckets)
    return warehouse.read(LOG_BY_ORDER)


def order_history(warehouse: Warehouse, order_ids: DataFrame) -> DataFrame:
    """Return all stored events for the given orders, scanning only their buckets."""
    distinct_ids = order_ids.select("order_id").distinct()
    buckets = distinct_ids.agg(
        collect_set(_bucket(col("order_id"), warehouse.note(_BUCKET_COUNT)))
    ).first()[0]
    return warehouse.read_matching(LOG_BY_ORDER, distinct_ids).filter(
        col("bucket").isin(buckets)
    )


def _max_ingested_at(events: DataFrame) -> datetime | None:
    return events.agg(F.max("ingested_at")).first()[0]


def _partition_by_ingest_date(events: DataFrame) -> DataFrame:
    return _rebalance_by_partition(
        events, "ingest_date", col("ingested_at").cast("date")
    )


def _rebalance_by_partition(
    events: DataFrame, partition_col: str, partition_expr: Column
) -> DataFrame:
    """Add a partition column and rebalance, so small partitions get one file and large ones are split across tasks."""
    return events.withColumn(partition_col, partition_expr).hint(
        "rebalance", partition_col
    )


def _bucket(order_id: Column, buckets: int) -> Column:
    return pmod(xxhash64(order_id), lit(buckets))
