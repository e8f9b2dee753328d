"""Readers for the four source tables, stored as Parquet, as CSV exports or in a warehouse's bronze layer."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from orderflow.functions.timestamps import timestamp_literal
from orderflow.session import materialize
from orderflow.sources.exports import Export, open_exports
from orderflow.sources.folders import Folder
from orderflow.sources.layers import BRONZE
from orderflow.sources.schemas import FEED_EVENT, SOURCES
from orderflow.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RawTables:
    """The raw inputs from which all downstream tables are built.

    ``record_counts`` holds the row counts of tables whose files were counted independently of parsing.
    """

    order_events: DataFrame
    order_items: DataFrame
    products: DataFrame
    stores: DataFrame
    paths: tuple[str, ...] = ()
    record_counts: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> RawTables:
        """Read every source table with :func:`read_source`."""
        root = Folder(spark, folder)
        paths = (
            f"{name}.{suffix}" for name in SOURCES for suffix in ("parquet", "csv")
        )
        tables = {name: read_source(spark, folder, name) for name in SOURCES}
        return cls(
            **tables, paths=tuple(root.url(path) for path in paths if root.exists(path))
        )

    @classmethod
    def from_csv(cls, spark: SparkSession, folder: str) -> RawTables:
        """Read ``<folder>/<table>.csv`` for a job that writes the rows out. Each action re-parses the CSV."""
        paths = tuple(f"{folder}/{name}.csv" for name in SOURCES)
        exports = dict(zip(SOURCES, open_exports(spark, paths)))
        tables = {name: _parse_export(export, name) for name, export in exports.items()}
        return cls(
            **tables,
            paths=paths,
            record_counts={name: export.n_records for name, export in exports.items()},
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return the tables keyed by name."""
        return {name: getattr(self, name) for name in SOURCES}

    def row_count(self, name: str) -> int:
        """Return the source row count of a table."""
        return (
            self.record_counts[name]
            if name in self.record_counts
            else getattr(self, name).count()
        )

    def fingerprint(self) -> int | None:
        """Hash the source files' metadata for change detection; return ``None`` if there are no source files."""
        if not self.paths:
            return None
        files = self.stores.sparkSession.read.load(
            list(self.paths), "binaryFile", recursiveFileLookup=True
        )
        return files.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table with its declared schema.

    ``folder`` either contains ``<name>.parquet`` or ``<name>.csv`` (a file or a folder), or is a warehouse root.
    """
    root = Folder(spark, folder)
    if root.exists(f"{name}.parquet"):
        return spark.read.schema(SOURCES[name]).parquet(f"{folder}/{name}.parquet")
    if root.exists(f"{name}.csv"):
        return materialize(
            _parse_export(open_exports(spark, [f"{folder}/{name}.csv"])[0], name),
            "parsed-export",
        )
    warehouse = Warehouse(spark, folder)
    if not warehouse.has(BRONZE[name]):
        raise FileNotFoundError(f"{folder} holds no table {name}")
    return _bronze_rows(warehouse, name)


def read_bronze(warehouse: Warehouse) -> RawTables:
    """Read the bronze tables with only their source columns, dropping the delivery metadata.

    Products from deliveries are excluded: they replace existing listings, so a refresh applies them separately.
    """
    return RawTables(**{name: _bronze_rows(warehouse, name) for name in SOURCES})


def _bronze_rows(warehouse: Warehouse, name: str) -> DataFrame:
    df = warehouse.read(BRONZE[name])
    if name == "products" and "file_name" in df.columns:
        df = df.filter(col("file_name").isNull())
    return df.select(SOURCES[name].names)


def _parse_export(export: Export, name: str) -> DataFrame:
    """Parse a CSV export. If the change log has no ``ingested_at`` column, set it to the current UTC time."""
    if name == "order_events" and export.header == FEED_EVENT.names:
        now = timestamp_literal(datetime.now(UTC).replace(tzinfo=None))
        return export.rows(FEED_EVENT).withColumn("ingested_at", now)
    return export.rows(SOURCES[name])
