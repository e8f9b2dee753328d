"""Parquet tables with atomic multi-table commits.

Plain Parquet has neither transactions nor ``MERGE``, but a failed job must not expose a partial
table, or a high-water mark without its rows. Spark therefore writes every result to a new folder,
and a small versioned manifest, written last, lists the folders that make up each table::

    <root>/_manifests/0000000007.json
    <root>/gold/fct_order_revenue/_write=0000000007-000002-3f9c21ab/create_month=2024-05-01/part-*.parquet

Files are never overwritten or deleted. A warehouse supports one writer at a time and any number of readers.
All jobs write through this class, so it is the only place to change to adopt a transactional table format.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, xxhash64
from pyspark.sql.types import StructType

from orderflow.operators.pruning import (
    bloom_anti_join,
    build_key_range_filter,
    bloom_semi_join,
    exclude_keys,
)
from orderflow.operators.relational import lookup_join
from orderflow.session import (
    WRITE_SETTINGS,
    default_settings,
    empty_dataframe,
    scratch_folder,
)
from orderflow.sources import manifest
from orderflow.sources.folders import Folder
from orderflow.sources.manifest import Table, Write

# Above this limit a table's newest writes are compacted, which keeps the manifest small for long-running streams.
MAX_WRITES = 9

# On-disk bytes that each task deduplicates when reading a patched table, roughly half a million narrow rows.
BYTES_PER_TASK = 8 << 20

# Internal columns: the row's write ID, its original write ID before compaction, and the tombstone flag.
_WRITE = "_write"
_FIRST_WRITE = "_first_write"
_REMOVED = "_removed"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class WarehouseError(RuntimeError):
    """The warehouse is not in the state that a job requires."""


class MissingTableError(WarehouseError):
    """A required table does not exist."""


class TableExistsError(WarehouseError):
    """A table already exists and no overwrite was requested."""


class ConcurrentWriteError(WarehouseError):
    """Another writer has committed since this warehouse was opened."""


class Warehouse:
    """A snapshot of the tables under one root, taken when it is opened, plus this instance's own writes.

    Reads have snapshot isolation: later writes do not affect a DataFrame that was already returned.
    Within a :meth:`transaction`, multiple threads may write to different tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the warehouse at ``root``, or a new one in the cluster's shared folder."""
        self.spark = spark
        self.root = Folder(spark, root or scratch_folder(spark, "warehouse"))
        self.version, self._tables, self._notes = manifest.read_latest(self.root)
        self._in_transaction = False
        self._write_numbers = itertools.count()

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's writes on exit, or roll back on failure. Nested blocks join the outer transaction."""
        if self._in_transaction:
            yield
            return
        snapshot = dict(self._tables), dict(self._notes)
        self._in_transaction = True
        self._write_numbers = itertools.count()
        try:
            with default_settings(self.spark, WRITE_SETTINGS):
                yield
            if (self._tables, self._notes) != snapshot:
                self._publish()
        except BaseException:
            self._tables, self._notes = snapshot
            raise
        finally:
            self._in_transaction = False

    def table_names(self) -> list[str]:
        """Return the sorted names of all tables."""
        return sorted(self._tables)

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self._tables

    def require_absent(self, names: Iterable[str]) -> None:
        """Raise ``TableExistsError`` if any of the tables exists."""
        if existing := [name for name in names if self.has(name)]:
            raise TableExistsError(
                f"{self.root.location} already holds {', '.join(existing)}"
            )

    def note(self, name: str, default: Any = None) -> Any:
        """Return a small metadata value committed with the tables, such as a high-water mark."""
        return self._notes.get(name, default)

    def set_note(self, name: str, value: Any) -> None:
        """Commit a JSON-serializable metadata value with the tables; ``None`` deletes it."""
        with self.transaction():
            if value is None:
                self._notes.pop(name, None)
            else:
                self._notes[name] = value

    def read(self, name: str) -> DataFrame:
        """Read a table, merging patches on read. Base rows are shuffled only if they may have been superseded."""
        table = self._table(name)
        base = [write for write in table.writes if not write.is_patch]
        # Once the patches are larger than the base, shuffling a hash per row is cheaper than shuffling the patch keys.
        if not table.patches or sum(write.size for write in table.patches) > sum(
            write.size for write in base
        ):
            return self._rows(name, table.writes)
        keys = self._scan(name, table.patches).select(*table.key)
        return exclude_keys(self._rows(name, base), keys, nulls_match=True).unionByName(
            self._rows(name, table.patches)
        )

    def read_matching(self, name: str, lookup_keys: DataFrame) -> DataFrame:
        """Read the rows that match ``lookup_keys``, whose columns must be key columns of the table.

        A clustered table is pruned to the relevant key ranges, and few non-matching rows are shuffled.
        """
        table = self._table(name)
        df = self._scan_around(name, lookup_keys)
        df = lookup_join(
            df,
            lookup_keys.distinct(),
            lookup_keys.columns,
            "left_semi",
            nulls_match=True,
        )
        return _drop_tombstones(_latest_per_key(df, table.key) if table.patches else df)

    def read_around(self, name: str, lookup_keys: DataFrame) -> DataFrame:
        """Like :meth:`read_matching`, but skip its shuffles and allow false positives, for callers that then join."""
        table = self._table(name)
        df = self._scan_around(name, lookup_keys)
        return _drop_tombstones(
            _drop_superseded_rows(df, table.key) if table.patches else df
        )

    def read_from(self, name: str, start_date: date) -> DataFrame:
        """Read a date-partitioned, append-only table from ``start_date`` on, without listing earlier partitions."""
        table = self._table(name)
        start_partition = f"{table.partition_by}={start_date}"
        return self._rows(
            name,
            _prune_writes(
                table.writes, lambda folder: _partition_of(folder) >= start_partition
            ),
        )

    def changed_since(self, name: str, version: int) -> bool:
        """Return whether an append-only table was written to after the given warehouse version."""
        return bool(self._writes_since(name, version))

    def read_appended(self, name: str, after_version: int) -> DataFrame:
        """Read the rows added to an append-only table after the given warehouse version."""
        df = self._scan(name, self._writes_since(name, after_version))
        return _drop_tombstones(
            df.filter(col(_FIRST_WRITE) > f"{after_version + 1:010d}")
        )

    def store(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        cluster_by: str | None = None,
    ) -> DataFrame:
        """Create or replace a table, and return the written rows.

        The table is partitioned by ``partition_by``, and its files are sorted by the string column ``cluster_by``.
        """
        table = Table(df.schema.jsonValue(), partition_by, cluster_by)
        with self.transaction():
            self._tables[name] = replace(table, writes=[self._write(name, table, df)])
        return self.read(name)

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append to a table, creating it if needed, and return the written rows. New columns are null in older rows."""
        table = self._tables.get(name) or Table(df.schema.jsonValue(), partition_by)
        old_schema = StructType.fromJson(table.schema)
        schema = StructType(
            [
                *old_schema,
                *(field for field in df.schema if field.name not in old_schema.names),
            ]
        )
        return self._add(name, replace(table, schema=schema.jsonValue()), df, schema)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        partition_by: str | None = None,
        cluster_by: str | None = None,
        extra_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert ``df``, which must be unique by ``key``, and return the written rows.

        Only these rows are written, as a patch. ``extra_columns`` carry change metadata for the
        caller: they appear in the returned rows but not in the table schema.
        """
        table = self._tables.get(name) or Table(
            df.drop(*extra_columns).schema.jsonValue(), partition_by, cluster_by
        )
        return self._add(name, table, df, df.schema, key)

    def replace_partitions(
        self, name: str, df: DataFrame, values: Iterable[object]
    ) -> None:
        """Overwrite the partitions for the given date or numeric ``values`` with ``df``.

        A target partition with no rows in ``df`` is dropped. Files in all other partitions are left untouched.
        """
        table = self._table(name)
        target_partitions = {
            f"{table.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in values
        }
        base = [write for write in table.writes if not write.is_patch]
        writes = (
            _prune_writes(
                base, lambda folder: _partition_of(folder) not in target_partitions
            )
            + table.patches
        )
        with self.transaction():
            if _prune_writes(
                table.patches, lambda folder: _partition_of(folder) in target_partitions
            ):
                # A patch row may supersede an older row in another partition, so tombstone it instead of dropping it.
                value = coalesce(
                    col(table.partition_by).cast("string"), lit(_NULL_PARTITION)
                )
                is_replaced = concat(lit(f"{table.partition_by}="), value).isin(
                    *target_partitions
                )
                tombstones = (
                    self._rows(name, table.patches)
                    .filter(is_replaced)
                    .withColumn(_REMOVED, lit(True))
                )
                writes.append(self._write(name, table, tombstones, is_patch=True))
            new_write = self._write(name, table, df, is_patch=bool(table.patches))
            if (
                extra_partitions := {
                    _partition_of(folder) for folder in new_write.folders
                }
                - target_partitions
            ):
                raise ValueError(
                    f"rows for {name} lie outside the replaced partitions: {sorted(extra_partitions)}"
                )
            self._tables[name] = replace(table, writes=[*writes, new_write])

    def compact(self, name: str) -> None:
        """Compact a table's writes and patches so that reads are plain scans and files have disjoint key ranges."""
        if len(self._table(name).writes) > 1:
            with self.transaction():
                self._merge(name, first=0)

    def drop(self, *names: str) -> None:
        """Remove the tables from the manifest if they exist. Their data files are not deleted."""
        with self.transaction():
            for name in names:
                self._tables.pop(name, None)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, which a retention job can delete once no reader needs them."""
        unreferenced = []
        for name, table in self._tables.items():
            referenced = {folder for write in table.writes for folder in write.folders}
            for write_folder in self.root.names(f"{name}/{_WRITE}=*"):
                if write_folder < _write_prefix(self.version + 1):
                    folders = self._folders(name, write_folder, table.partition_by) or [
                        write_folder
                    ]
                    unreferenced += [
                        self.root.url(f"{name}/{path}")
                        for path in folders
                        if path not in referenced
                    ]
        return unreferenced

    def _table(self, name: str) -> Table:
        if not self.has(name):
            raise MissingTableError(f"{self.root.location} has no table {name}")
        return self._tables[name]

    def _writes_since(self, name: str, version: int) -> list[Write]:
        return _prune_writes(
            self._table(name).writes, lambda folder: folder > _write_prefix(version + 1)
        )

    def _add(
        self,
        name: str,
        table: Table,
        df: DataFrame,
        schema: StructType,
        key: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df``, as a patch if ``key`` is given, and read it back. Empty writes are not added to the table."""
        with self.transaction():
            new_write = self._write(
                name, table, df, is_patch=bool(key and table.writes)
            )
            written_df = _drop_tombstones(self._scan(name, [new_write], schema))
            if new_write.folders and (table.partition_by or not written_df.isEmpty()):
                table = replace(
                    table, key=list(key or table.key), writes=[*table.writes, new_write]
                )
            self._tables[name] = table
            if new_write in table.writes and len(table.writes) > MAX_WRITES:
                # To limit write amplification, compact a write only once the newer writes total half its row count.
                # Byte sizes would mislead: many well-compressed rows can be smaller than a few small files' footers.
                row_counts = [
                    self._scan(name, [write]).count() for write in table.writes
                ]
                eligible_indices = (
                    i
                    for i, count in enumerate(row_counts)
                    if count <= 2 * sum(row_counts[i + 1 :])
                )
                self._merge(
                    name, min(next(eligible_indices, MAX_WRITES), MAX_WRITES - 1)
                )
        return written_df

    def _merge(self, name: str, first: int) -> None:
        """Compact a table's writes from index ``first`` onward into a single write."""
        table = self._table(name)
        df = self._scan(name, table.writes[first:])
        has_patches = any(write.is_patch for write in table.writes[first:])
        if has_patches:
            df = _latest_per_key(df, table.key)
        if first == 0:
            df = df.filter(col(_REMOVED).isNull())
        if table.cluster_by:
            df = df.repartitionByRange(table.cluster_by)
        merged_write = self._write(name, table, df, is_patch=has_patches and first > 0)
        self._tables[name] = replace(
            table, writes=[*table.writes[:first], merged_write]
        )

    def _rows(self, name: str, writes: list[Write]) -> DataFrame:
        df = self._scan(name, writes)
        needs_dedup = len(writes) > 1 and any(write.is_patch for write in writes)
        n_tasks = sum(write.size for write in writes) // BYTES_PER_TASK
        return _drop_tombstones(
            _drop_superseded_rows(df, self._table(name).key, n_tasks)
            if needs_dedup
            else df
        )

    def _scan_around(self, name: str, lookup_keys: DataFrame) -> DataFrame:
        table = self._table(name)
        df = self._scan(name, table.writes)
        if table.cluster_by in lookup_keys.columns:
            df = df.filter(build_key_range_filter(lookup_keys, table.cluster_by))
        return bloom_semi_join(df, lookup_keys)

    def _scan(
        self, name: str, writes: list[Write], schema: StructType | None = None
    ) -> DataFrame:
        schema = StructType(
            list(schema or StructType.fromJson(self._table(name).schema))
        )
        columns = [
            *schema.names,
            _REMOVED,
            coalesce(_FIRST_WRITE, _WRITE).alias(_FIRST_WRITE),
        ]
        schema = (
            schema.add(_REMOVED, "boolean")
            .add(_FIRST_WRITE, "string")
            .add(_WRITE, "string")
        )
        folders = [
            self.root.url(f"{name}/{folder}")
            for write in writes
            for folder in write.folders
        ]
        if not folders:
            return empty_dataframe(self.spark, schema).select(*columns)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.root.url(name))
            .parquet(*folders)
            .select(*columns)
        )

    def _write(
        self, name: str, table: Table, df: DataFrame, is_patch: bool = False
    ) -> Write:
        folder = f"{_write_prefix(self.version + 1)}-{next(self._write_numbers):06d}-{uuid.uuid4().hex[:8]}"
        if table.cluster_by:
            df = df.sortWithinPartitions(
                *filter(None, [table.partition_by, table.cluster_by])
            )
        df.write.parquet(
            self.root.url(f"{name}/{folder}"), partitionBy=table.partition_by
        )
        return Write(
            self._folders(name, folder, table.partition_by),
            self.root.size(f"{name}/{folder}"),
            is_patch,
        )

    def _folders(self, name: str, folder: str, partition_by: str | None) -> list[str]:
        if not partition_by:
            return [folder]
        return [
            f"{folder}/{partition}"
            for partition in self.root.names(f"{name}/{folder}/{partition_by}=*")
        ]

    def _publish(self) -> None:
        try:
            manifest.publish(self.root, self.version + 1, self._tables, self._notes)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another job has changed {self.root.location}; open it again"
            ) from error
        self.version += 1


def _write_prefix(version: int) -> str:
    return f"{_WRITE}={version:010d}"


def _partition_of(folder: str) -> str:
    return folder.partition("/")[2]


def _prune_writes(
    writes: Iterable[Write], predicate: Callable[[str], bool]
) -> list[Write]:
    pruned = (
        replace(write, folders=list(filter(predicate, write.folders)))
        for write in writes
    )
    return [write for write in pruned if write.folders]


def _latest_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest row for each key. A key has at most one row per write, so window partitions stay small."""
    is_latest = col(_FIRST_WRITE) == F.max(_FIRST_WRITE).over(Window.partitionBy(*key))
    return df.withColumn("_is_last", is_latest).filter("_is_last").drop("_is_last")


def _drop_superseded_rows(
    df: DataFrame, key: Sequence[str], n_tasks: int = 0
) -> DataFrame:
    """Deduplicate like :func:`_latest_per_key`, but count key hashes first to shuffle only rows with duplicate keys.

    If ``n_tasks`` exceeds the core count, the hashes are repartitioned before counting. Most are unique,
    so map-side aggregation would only fill the memory of the scan tasks.
    """

    def repartition_if_needed(input_df: DataFrame, *columns: str) -> DataFrame:
        exceeds_parallelism = (
            n_tasks > input_df.sparkSession.sparkContext.defaultParallelism
        )
        return (
            input_df.repartition(n_tasks, *columns) if exceeds_parallelism else input_df
        )

    df = df.withColumn("_digest", xxhash64(*key))
    dupes = (
        repartition_if_needed(df, "_digest")
        .groupBy("_digest")
        .count()
        .filter(col("count") > 1)
        .select("_digest")
    )
    latest_df = _latest_per_key(
        repartition_if_needed(bloom_semi_join(df, dupes), *key), key
    )
    return bloom_anti_join(df, dupes).unionByName(latest_df).drop("_digest")


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(col(_REMOVED).isNull()).drop(_REMOVED, _FIRST_WRITE)
