"""Exact deduplication using an extendible hash index on shared storage, built with DataFrame functions only.

Each text is hashed to a *key*. The *directory* maps the leading bits of a key to a bucket, and
doubles whenever splitting an overfull bucket requires another bit. Each bucket is one partition
(its *owner*), whose task sorts the key range, chains hash collisions by comparing the text bytes,
and writes one file. A hot key that is too large for a bucket cannot be split by prefix, so its rows
are distributed across overflow pages, each with its own partition.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    get,
    octet_length,
    pmod,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from orderflow.llm.frames import (
    STEP_SETTINGS,
    collection_literal,
    create_literal_table,
    store,
    text_or_empty,
)
from orderflow.operators.relational import lookup_join
from orderflow.session import default_settings, scratch_folder
from orderflow.sources.folders import Folder

BUCKET_BYTES = 32 << 20

# Limits on directory depth and overflow key count. Beyond these, buckets grow and their tasks spill to disk.
MAX_DEPTH = 18
MAX_OVERFLOW_KEYS = 10_000

_ROW_OVERHEAD = 64


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Index ``docs`` in the shared folder and return :meth:`TextIndex.decisions`."""
    return TextIndex.build(
        docs, scratch_folder(docs.sparkSession, "text-index")
    ).decisions()


def normalized_text() -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to one space, treating null as an empty string."""
    return regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


@dataclass(frozen=True)
class TextIndex:
    """Hash index stored at ``location``. It has one entry per row and stores each distinct text once per page."""

    spark: SparkSession
    location: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        location: str,
        bucket_bytes: int = BUCKET_BYTES,
        key_bits: int = 63,
    ) -> TextIndex:
        """Index the full texts of ``docs`` in a new folder. ``bucket_bytes`` and ``key_bits`` do not affect results."""
        spark = docs.sparkSession
        keyed_docs = _with_hash_key(docs, key_bits)
        key_sizes = store(
            keyed_docs.groupBy("key").agg(
                F.sum(octet_length("text") + _ROW_OVERHEAD).alias("load")
            ),
            "key-loads",
        )
        is_hot_key = col("load") > bucket_bytes / 2
        directory = grow_directory(
            _build_size_histogram(
                key_sizes.filter(~is_hot_key), bucket_bytes, key_bits
            ),
            bucket_bytes,
        )

        n_partitions, overflow = max(directory) + 1, []
        for key, size_bytes in (
            key_sizes.filter(is_hot_key)
            .orderBy(desc("load"), "key")
            .take(MAX_OVERFLOW_KEYS)
        ):
            overflow.append(
                {
                    "key": key,
                    "first_page": n_partitions,
                    "n_pages": math.ceil(size_bytes / bucket_bytes),
                }
            )
            n_partitions += overflow[-1]["n_pages"]
        layout = {"key_bits": key_bits, "directory": directory, "overflow": overflow}

        page = col("first_page") + pmod(F.hash("doc_id"), col("n_pages"))
        routed = _assign_buckets(keyed_docs, layout).select(
            coalesce(page, "bucket").alias("owner"),
            page.isNotNull().alias("overflow"),
            "key",
            "text",
            "doc_id",
        )
        folder = Folder(spark, location)
        with default_settings(spark, STEP_SETTINGS):
            _build_collision_chains(
                routed.repartitionById(n_partitions, "owner")
            ).write.parquet(folder.url("pages"))
        folder.create_text("directory.json", json.dumps(layout))
        return cls(spark, location)

    def layout(self) -> dict:
        """Read ``key_bits``, ``directory`` and ``overflow``. This metadata is written last, as a completion marker."""
        return json.loads(Folder(self.spark, self.location).read_text("directory.json"))

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each indexed row.

        Rows with equal :func:`normalized_text` form a duplicate group, so null and empty texts are
        grouped together. Exactly one row per group is kept, even if rows or ids repeat: the one with the
        smallest id, with nulls last. Other columns are ignored, and empty input returns no rows.
        """
        entries = self._entries()
        overflow_entries = entries.filter("overflow")
        representatives = overflow_entries.filter(col("text").isNotNull())
        merged_groups = lookup_join(
            representatives.select("owner", "key", "link", "text"),
            _aggregate_duplicate_groups(representatives),
            ["key", "text"],
        )
        merged_entries = overflow_entries.drop("keep_id", "group_size").join(
            merged_groups.drop("text"), ["owner", "key", "link"]
        )
        is_canonical = col("is_head") & col("doc_id").eqNullSafe(col("keep_id"))
        all_entries = entries.filter("NOT overflow").unionByName(merged_entries)
        return all_entries.select(
            "doc_id", "keep_id", "group_size", is_canonical.alias("kept"), "text_sha256"
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the ``keep_id`` of the matching indexed text, or null if there is none.

        Only the buckets and overflow pages that the input keys map to are searched.
        """
        layout = self.layout()
        probes = _with_hash_key(docs, layout["key_bits"])
        pages = sequence("first_page", col("first_page") + col("n_pages") - 1)
        partitions = (
            _assign_buckets(probes, layout)
            .select(coalesce(pages, array("bucket")).alias("owners"))
            .distinct()
        )
        partition_ids = [
            partition_id for row in partitions.collect() for partition_id in row.owners
        ]
        groups = _aggregate_duplicate_groups(
            self._entries().filter(col("is_head") & col("owner").isin(partition_ids))
        )
        return lookup_join(probes, groups, ["key", "text"], "left").select(
            "doc_id", "keep_id"
        )

    def _entries(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/pages")


def grow_directory(range_sizes: Sequence[int], capacity: int) -> list[int]:
    """Return the smallest directory (a bucket id per slot) in which no bucket exceeds ``capacity``.

    ``range_sizes`` holds the byte sizes of equal-width key ranges, and its length must be a power of two.
    A single range is never split.
    """
    prefix_sums = [0, *accumulate(range_sizes)]
    directory, ranges = [0], [(0, len(range_sizes))]
    pending = [0]
    while pending:
        bucket = pending.pop()
        low, high = ranges[bucket]
        if prefix_sums[high] - prefix_sums[low] <= capacity or high - low == 1:
            continue
        if high - low == len(range_sizes) // len(directory):
            directory = [entry for entry in directory for _ in range(2)]
        slot_width = len(range_sizes) // len(directory)
        middle = (low + high) // 2
        sibling = len(ranges)
        directory[middle // slot_width : high // slot_width] = [sibling] * (
            (high - middle) // slot_width
        )
        ranges[bucket] = (low, middle)
        ranges.append((middle, high))
        pending += [bucket, sibling]
    return directory


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    if not 1 <= key_bits <= 63:
        raise ValueError("key_bits must be between 1 and 63")
    texts = docs.select("doc_id", normalized_text().alias("text"))
    return texts.withColumn("key", shiftrightunsigned(xxhash64("text"), 64 - key_bits))


def _assign_buckets(df: DataFrame, layout: dict) -> DataFrame:
    """Add the ``bucket`` of each ``key`` and, if the key overflows, its ``first_page`` and ``n_pages``."""
    depth = len(layout["directory"]).bit_length() - 1
    slot = shiftright("key", layout["key_bits"] - depth).cast("int")
    overflow_pages = create_literal_table(
        df.sparkSession,
        layout["overflow"],
        "key: bigint, first_page: int, n_pages: int",
    )
    bucketed = df.withColumn(
        "bucket", get(collection_literal(layout["directory"], "array<int>"), slot)
    )
    return bucketed.join(broadcast(overflow_pages), "key", "left")


def _build_size_histogram(
    key_sizes: DataFrame, capacity: int, key_bits: int
) -> list[int]:
    """Return the byte sizes of equal-width key ranges, using roughly 16 or more ranges per bucket."""
    total_bytes = key_sizes.agg(F.sum("load")).first()[0] or 0
    depth = min((total_bytes // capacity).bit_length() + 4, MAX_DEPTH, key_bits)
    bytes_by_prefix = dict(
        key_sizes.groupBy(shiftright("key", key_bits - depth)).sum("load").collect()
    )
    return [bytes_by_prefix.get(prefix, 0) for prefix in range(1 << depth)]


def _build_collision_chains(df: DataFrame) -> DataFrame:
    """Assign each distinct text of a key a chain position, ``link``. Only its first row retains the text."""
    chain_position = dense_rank().over(
        Window.partitionBy("owner", "key").orderBy("text")
    )
    id_window = Window.partitionBy("owner", "key", "text").orderBy(
        asc_nulls_last("doc_id")
    )
    group_window = id_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    grouped = df.withColumns(
        {
            "is_head": row_number().over(id_window) == 1,
            "keep_id": F.min("doc_id").over(group_window),
            "group_size": count("*").over(group_window),
        }
    )
    chained = grouped.withColumn("link", chain_position)
    return chained.withColumns(
        {"text_sha256": sha2("text", 256), "text": when(col("is_head"), col("text"))}
    )


def _aggregate_duplicate_groups(representatives: DataFrame) -> DataFrame:
    return representatives.groupBy("key", "text").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
