"""Binary token shards, stored in training order.

A keyed permutation assigns each sequence a *slot* (its position in the training order) without a
random sort or a lookup table. Shard ``n`` is the file ``shard-<n>.bin``, which holds the slots
starting at ``n * shard_sequences`` as raw little-endian token ids with a fixed stride. A trainer
reads the shards sequentially and can resume from any slot with one seek. ``shard-<n>.parquet``
indexes the documents in each sequence. ``manifest.json`` is written last as the commit marker.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from orderflow.llm.arrays import mix64
from orderflow.llm.frames import STEP_SETTINGS
from orderflow.llm.packing import pack_sequences
from orderflow.llm.vocabulary import Vocabulary
from orderflow.session import default_settings, force_evaluation
from orderflow.sources.folders import Folder

MANIFEST = "manifest.json"

_SEQUENCES_PER_READ = 256


@dataclass(frozen=True)
class Manifest:
    """Metadata required to read a set of shards."""

    n_sequences: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_id: int

    @property
    def n_shards(self) -> int:
        """The number of shards. Only the last one may be partially filled."""
        return math.ceil(self.n_sequences / self.shard_sequences)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize


def write_shards(
    docs: DataFrame,
    location: str,
    vocabulary: Vocabulary,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    waves: int = 4,
) -> Manifest:
    """Tokenize ``docs`` without truncation and write shards to ``location``, permuted by ``key``.

    The write is split into ``waves`` to limit shuffle disk usage to one wave's tokens at a time.
    Output is byte-identical for the same rows, vocabulary and key, and each file is written
    atomically, so failed tasks and interrupted jobs are safe to retry. Raises ``FileExistsError``
    if ``location`` already holds a complete shard set.

    Every row is written, including duplicates. A null or empty text produces only the end id, a
    long text spans multiple sequences, and a null document id is indexed as null. Extra columns
    are ignored. Empty input produces a manifest with no shards.
    """
    if min(sequence_length, shard_sequences, waves) < 1:
        raise ValueError("sequence_length, shard_sequences and waves must be positive")
    spark = docs.sparkSession
    folder = Folder(spark, location)
    if folder.exists(MANIFEST):
        raise FileExistsError(folder.url(MANIFEST))
    sequences, n_sequences = pack_sequences(docs, vocabulary, sequence_length)
    manifest = Manifest(
        n_sequences,
        sequence_length,
        shard_sequences,
        vocabulary.dtype.str,
        vocabulary.end_id,
    )

    @arrow_udf("bigint")
    def slot_udf(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(
            compute_training_slots(sequence_ids.to_numpy(), n_sequences, key)
        )

    # Mark the UDF nondeterministic so Spark runs it once per row instead of re-evaluating it in the filter.
    assigned = sequences.withColumn("slot", slot_udf.asNondeterministic()("sequence"))
    assigned = assigned.withColumn("shard", expr(f"int(slot div {shard_sequences})"))
    shards_per_wave = math.ceil(manifest.n_shards / waves) or 1
    for first_shard in range(0, manifest.n_shards, shards_per_wave):
        wave = assigned.filter(
            col("shard").between(first_shard, first_shard + shards_per_wave - 1)
        )
        partitioned = wave.repartitionById(
            shards_per_wave, "shard"
        ).sortWithinPartitions("slot")
        with default_settings(spark, STEP_SETTINGS):
            force_evaluation(
                partitioned.mapInArrow(
                    partial(_write_shard, location=folder.location), "shard int"
                )
            )
    folder.create_text(MANIFEST, json.dumps(asdict(manifest)))
    return manifest


def read_manifest(spark: SparkSession, location: str) -> Manifest:
    """Read the manifest of a complete shard set."""
    return Manifest(**json.loads(Folder(spark, location).read_text(MANIFEST)))


def read_shards(spark: SparkSession, location: str, first_slot: int = 0) -> DataFrame:
    """Read sequences in training order, starting at ``first_slot`` without scanning earlier ones.

    Returns ``slot``, ``shard``, ``sequence`` (the id assigned during packing), ``n_tokens``
    (excluding padding), ``doc_ids`` and the padded ``token_ids``.
    """
    manifest = read_manifest(spark, location)
    first_shard = min(first_slot // manifest.shard_sequences, manifest.n_shards)
    shards = spark.range(
        first_shard, manifest.n_shards, 1, max(manifest.n_shards - first_shard, 1)
    )
    reader = partial(
        _read_shards,
        location=Folder(spark, location).location,
        manifest=manifest,
        first_slot=first_slot,
    )
    return shards.mapInArrow(
        reader,
        "slot bigint, shard int, sequence bigint, n_tokens int, doc_ids array<bigint>, token_ids array<int>",
    )


def compute_training_slots(
    sequence_ids: np.ndarray, n_sequences: int, key: str
) -> np.ndarray:
    """Map ``sequence_ids`` to slots using the permutation of ``range(n_sequences)`` derived from ``key``.

    An eight-round Feistel network permutes the smallest power-of-four domain that covers
    ``n_sequences``. Out-of-range results are permuted again until they are in range (cycle walking).
    """
    half_bits = max((n_sequences - 1).bit_length() + 1 >> 1, 1)
    half_mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")
    slots = sequence_ids.astype(np.uint64)
    pending = np.arange(len(slots))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & half_mask
        for round_key in round_keys:
            left, right = right, left ^ mix64(right ^ round_key) & half_mask
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= n_sequences]
    return slots.astype(np.int64)


def _shard_path(location: str, shard: int) -> tuple[FileSystem, str]:
    """Resolve a Spark-qualified location to its filesystem and the shard's path without an extension."""
    scheme, _, rest = location.partition(":")
    fs, path = FileSystem.from_uri(
        {"file": rest, "s3a": f"s3:{rest}"}.get(scheme, location)
    )
    return fs, f"{path}/shard-{shard:08d}"


def _write_shard(
    batches: Iterable[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    """Write this task's partition as a single shard."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    fs, path = _shard_path(location, table["shard"][0].as_py())
    fs.create_dir(path.rpartition("/")[0])
    tmp_path = f"{path}.{uuid.uuid4().hex}.draft"

    with fs.open_output_stream(tmp_path, buffer_size=1 << 20) as stream:
        for tokens in table["tokens"]:
            stream.write(tokens.as_buffer())
    fs.move(tmp_path, f"{path}.bin")
    pq.write_table(
        table.select(["slot", "shard", "sequence", "n_tokens", "doc_ids"]),
        tmp_path,
        filesystem=fs,
    )
    fs.move(tmp_path, f"{path}.parquet")
    yield batches[0].select(["shard"])[:1]


def _read_shards(
    batches: Iterable[pa.RecordBatch],
    location: str,
    manifest: Manifest,
    first_slot: int,
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        fs, path = _shard_path(location, shard)
        with fs.open_input_file(f"{path}.parquet") as stream:
            index = pq.ParquetFile(stream).read(use_threads=False)
        start_row = min(
            max(first_slot - shard * manifest.shard_sequences, 0), len(index)
        )
        with fs.open_input_file(f"{path}.bin") as stream:
            stream.seek(start_row * manifest.stride)
            for rows in index[start_row:].to_batches(_SEQUENCES_PER_READ):
                token_ids = np.frombuffer(
                    stream.read(len(rows) * manifest.stride), manifest.dtype
                ).astype(np.int32)
                offsets = (
                    np.arange(len(rows) + 1, dtype=np.int32) * manifest.sequence_length
                )
                yield rows.append_column(
                    "token_ids", pa.ListArray.from_arrays(offsets, token_ids)
                )
