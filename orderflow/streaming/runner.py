"""Shared streaming utilities: triggers, checkpoints, and exactly-once micro-batch commits."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from orderflow.operators.skew import estimate_shuffle_partitions
from orderflow.session import (
    WRITE_SETTINGS,
    default_settings,
    empty_dataframe,
    force_evaluation,
)
from orderflow.sources.warehouse import Warehouse, WarehouseError

# State is never evicted, so keep it on disk in RocksDB and checkpoint only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# By default Spark ignores files more than a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Trigger interval and rate limit for a file stream.

    With an ``interval`` such as ``"1 minute"`` the query runs indefinitely. Without one it stops
    after processing the files that were available when it started.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a file stream reader with the configured rate limit."""
        reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )

    def parquet(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Return a streaming DataFrame of the Parquet files that arrive in ``path``."""
        return self.reader(spark).schema(schema).parquet(path)


AVAILABLE_NOW = Pace()


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    trigger: Pace,
    owns: Sequence[str] = (),
    state_rows: int = 0,
) -> StreamingQuery:
    """Start or resume the stream ``name``, passing new or updated rows to ``process_batch``.

    Each batch's writes are committed atomically with its batch ID. If Spark stops before its own
    commit, it replays the batch, and the stored ID prevents duplicate writes.
    The tables in ``owns`` mirror the stream's state, so they must not exist before the first run.
    That run also fixes the state store count: the session's shuffle partitions, or more if ``state_rows`` requires it.
    """
    checkpoint = _checkpoint_location(warehouse, name, owns)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.note(name)["batch"]:
            # A replayed batch must still be evaluated, or the state store would miss its updates.
            force_evaluation(batch_df)
            return
        # AQE is disabled in a stateful stream's session. The union moves the batch to a session with skew handling.
        batch_df = empty_dataframe(warehouse.spark, batch_df.schema).union(batch_df)
        with warehouse.transaction():
            process_batch(batch_df)
            warehouse.set_note(name, {"checkpoint": checkpoint, "batch": batch_id})

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )
    # A streaming query copies the session config when it starts.
    with default_settings(
        warehouse.spark, _STATE_SETTINGS | WRITE_SETTINGS
    ), _sized_state_stores(warehouse, state_rows):
        return writer.start(checkpointLocation=warehouse.root.url(checkpoint))


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add a ``batch_time`` column that is constant within a micro-batch and stable across replays."""
    return stream_df.withColumn("batch_time", current_timestamp())


def is_first_batch() -> Column:
    """Return an aggregate that is true only in a group's first micro-batch. Requires :func:`with_batch_time`."""
    return F.min("batch_time") == F.max("batch_time")


@contextmanager
def _sized_state_stores(warehouse: Warehouse, state_rows: int) -> Iterator[None]:
    """Temporarily set shuffle partitions so that a new stream gets enough state stores for ``state_rows``."""
    conf = warehouse.spark.conf
    original_partitions = conf.get(_PARTITIONS_SETTING, None)
    conf.set(
        _PARTITIONS_SETTING, estimate_shuffle_partitions(warehouse.spark, state_rows)
    )
    try:
        yield
    finally:
        if original_partitions is None:
            conf.unset(_PARTITIONS_SETTING)
        else:
            conf.set(_PARTITIONS_SETTING, original_partitions)


def _checkpoint_location(warehouse: Warehouse, name: str, owns: Sequence[str]) -> str:
    """Get or assign the checkpoint path. It is stored in the warehouse to keep stream progress and tables in sync."""
    if warehouse.note(name) is None:
        warehouse.require_absent(owns)
        warehouse.set_note(
            name,
            {"checkpoint": f"_checkpoints/{name}-{uuid.uuid4().hex[:8]}", "batch": -1},
        )
    progress = warehouse.note(name)
    if progress["batch"] >= 0 and not warehouse.root.exists(progress["checkpoint"]):
        raise WarehouseError(
            f"the checkpoint of {name} is gone: {warehouse.root.url(progress['checkpoint'])}"
        )
    return progress["checkpoint"]
