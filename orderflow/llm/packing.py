"""Tokenize documents and pack them into numbered, fixed-length sequences."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    get,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from orderflow.llm.arrays import iter_rows, iter_text_slices
from orderflow.llm.frames import collection_literal, store, text_or_empty
from orderflow.llm.vocabulary import BatchTokenizer, Vocabulary

STREAM_BYTES = 4 << 20

# These cap the stream lengths and hot keys collected to the driver. Beyond these limits, streams get longer.
MAX_STREAMS = 1 << 18
MAX_SPREAD_DOCUMENTS = 10_000
COPIES_PER_STREAM = 1024


def pack_sequences(
    docs: DataFrame, vocabulary: Vocabulary, length: int
) -> tuple[DataFrame, int]:
    """Pack all documents into sequences of ``length`` tokens, and return the sequences and their count.

    Documents are hash-partitioned into *streams*. Within a stream they are concatenated in hash order,
    each followed by the end token, so the result does not depend on the input partitioning. Returns
    ``sequence`` (consecutive from 0), ``n_tokens`` (excluding padding), ``doc_ids`` (the documents
    fully or partly in the sequence, in order) and the packed ``tokens``.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )
    texts = texts.withColumn("digest", xxhash64("doc_id", "text"))
    size = F.sum(octet_length("text") + 1).alias("size")
    digest_counts = store(
        texts.groupBy("digest").agg(count("*").alias("n"), size), "row-repeats"
    )
    n_streams = min(
        math.ceil((digest_counts.agg(F.sum("size")).first()[0] or 1) / STREAM_BYTES),
        MAX_STREAMS,
    )

    tokenized = _build_copy_blocks(texts, digest_counts).mapInArrow(
        partial(_tokenize, vocabulary=vocabulary),
        "doc_id bigint, digest bigint, block bigint, n bigint, tokens binary",
    )
    stream_id = pmod(xxhash64("digest", "block"), lit(n_streams)).cast("int")
    copy_number = row_number().over(
        Window.partitionBy("stream", "digest").orderBy("doc_id")
    )
    sorted_docs = (
        tokenized.withColumn("stream", stream_id)
        .withColumn("n", explode(sequence(lit(1), "n")))
        .repartition("stream")
        .withColumn("copy", copy_number)
        .sortWithinPartitions("stream", xxhash64("copy", "digest"), "doc_id")
        .select("stream", "doc_id", "tokens")
    )
    pack = partial(_pack_batches, length=length, padding=vocabulary.packed_end)
    schema = (
        "stream int, place bigint, n_tokens int, doc_ids array<bigint>, tokens binary"
    )
    packed = store(sorted_docs.mapInArrow(pack, schema), "sequences")

    stream_lengths = dict(packed.groupBy("stream").count().collect())
    stream_offsets = [
        0,
        *accumulate(stream_lengths.get(stream_id, 0) for stream_id in range(n_streams)),
    ]
    sequence_id = get(
        collection_literal(stream_offsets, "array<bigint>"), col("stream")
    ) + col("place")
    return (
        packed.select(sequence_id.alias("sequence"), "n_tokens", "doc_ids", "tokens"),
        stream_offsets[-1],
    )


def _build_copy_blocks(texts: DataFrame, digest_counts: DataFrame) -> DataFrame:
    """Return rows that each represent ``n`` copies. Heavily duplicated rows get one ``block`` per stream needed."""
    hot_keys = (
        digest_counts.filter(col("n") > COPIES_PER_STREAM)
        .orderBy(desc("n"), "digest")
        .take(MAX_SPREAD_DOCUMENTS)
    )
    is_hot_key = col("digest").isin([row["digest"] for row in hot_keys])
    regular_rows = texts.filter(~is_hot_key).withColumns(
        {"block": lit(0).cast("bigint"), "n": lit(1).cast("bigint")}
    )
    if not hot_keys:
        return regular_rows
    hot_counts = texts.filter(is_hot_key).groupBy(*texts.columns).count()
    blocks = hot_counts.withColumn(
        "block", explode(sequence(lit(0), col("count") - 1, lit(COPIES_PER_STREAM)))
    )
    sized_blocks = blocks.withColumn(
        "n", least(col("count") - col("block"), lit(COPIES_PER_STREAM))
    )
    return regular_rows.unionByName(
        sized_blocks.drop("count").repartition("digest", "block")
    )


def _tokenize(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    tokenize = BatchTokenizer(vocabulary)
    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for rows in iter_text_slices(texts, max_bytes=12 << 20, max_rows=len(texts)):
            yield batch[rows].drop_columns("text").append_column(
                "tokens", tokenize(texts[rows].to_pylist())
            )


def _pack_batches(
    batches: Iterable[pa.RecordBatch], length: int, padding: bytes
) -> Iterator[pa.RecordBatch]:
    field_types = {
        "stream": pa.int32(),
        "place": pa.int64(),
        "n_tokens": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "tokens": pa.binary(),
    }
    sequences = (
        (
            stream_id,
            index,
            n_tokens := len(tokens) // len(padding),
            doc_ids,
            tokens + padding * (length - n_tokens),
        )
        for stream_id, docs in groupby(iter_rows(batches), itemgetter(0))
        for index, (doc_ids, tokens) in enumerate(
            _chunk_stream(docs, length * len(padding))
        )
    )
    while rows := list(islice(sequences, 512)):
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=pa.schema(field_types)
        )


def _chunk_stream(
    docs: Iterable[tuple], chunk_bytes: int
) -> Iterator[tuple[list[int], bytes]]:
    doc_ids, buffer = [], b""
    for _, doc_id, tokens in docs:
        remaining = memoryview(tokens)
        while remaining:
            free_bytes = chunk_bytes - len(buffer)
            doc_ids.append(doc_id)
            buffer = buffer + remaining[:free_bytes]
            remaining = remaining[free_bytes:]
            if len(buffer) == chunk_bytes:
                yield doc_ids, buffer
                doc_ids, buffer = [], b""
    if buffer:
        yield doc_ids, buffer
