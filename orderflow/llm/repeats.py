"""Exact substring deduplication using suffix arrays.

A *window* is a substring of the minimum duplicate length. A corpus does not fit in one suffix array,
so the text is partitioned into blocks such that identical windows are co-located:

1. A window's *anchor* is its minimizer: the smallest hash of its fixed-width substrings. Identical
   windows share an anchor and adjacent ones usually do, so there is one row per few dozen bytes.
   A window whose anchor occurs only once cannot be a duplicate.
2. Each remaining anchor gets a partition key, ``home``: one of the regions where it occurs. Adjacent
   anchors usually get the same key, so a duplicated passage is shuffled in long fragments.
3. A suffix array over each block of partitions identifies the windows with an earlier occurrence.

A partition too large for one block is split. The first occurrences within its parts are then
reprocessed, using the hash of the whole window as the anchor, until no partition is split.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    floor,
    lag,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from orderflow.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    sliding_uint64,
    iter_rows,
    split_batches,
)
from orderflow.llm.frames import (
    DOCUMENT_KEY,
    extract_document_id,
    to_keyed_bytes,
    n_rows,
    salted_join,
    store,
)
from orderflow.llm.suffixes import compute_lcp_array, build_suffix_array
from orderflow.operators.pruning import bloom_anti_join, bloom_semi_join
from orderflow.operators.relational import lookup_join, union_all

BLOCK_BYTES = 1 << 19

_ANCHOR_BYTES = 32
_BUCKET_BYTES = 1 << 11
_PIECE_BYTES = 1 << 14
_SMALLEST_BLOCK = 1 << 17


class _TextFragment(NamedTuple):
    """A document slice starting at byte offset ``origin``, assigned to one ``part`` of partition ``home``."""

    home: int
    part: int
    divided: bool
    id: int
    version: int
    origin: int
    text: bytes


def remove_repeats(
    docs: DataFrame, length: int = 100, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also starts earlier in the input.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Substrings may
    overlap, but never cross documents. For every row, returns ``doc_id``, ``n_bytes``, the maximal
    ``removed`` spans (``start`` and exclusive ``end``) and the remaining UTF-8 bytes as ``kept``, which
    may contain partial characters at span boundaries. The result does not depend on ``block_bytes``.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as one
    document and get the same result; different texts with the same id are ordered by their hash. Other
    columns are ignored, and empty input returns no rows.
    """
    if length < 8:
        raise ValueError("length must be at least 8")
    texts = to_keyed_bytes(docs)
    fragments = texts.filter(F.length("text") >= length).withColumn(
        "origin", lit(0).cast("bigint")
    )
    anchor_bytes = min(_ANCHOR_BYTES, length)
    duplicate_runs = []
    while not duplicate_runs or not fragments.isEmpty():
        blocks = _build_blocks(
            fragments,
            _find_candidate_ranges(fragments, length, anchor_bytes),
            length,
            block_bytes,
        )
        schema = f"doc {DOCUMENT_KEY}, start bigint, end bigint, undecided binary"
        runs = store(
            blocks.mapInArrow(partial(_search_blocks, length=length), schema),
            "window-runs",
        )
        duplicate_runs.append(runs.filter("undecided IS NULL"))
        fragments = runs.filter("undecided IS NOT NULL").selectExpr(
            "doc", "undecided AS text", "start AS origin"
        )
        # Once anchors cover the whole window, double the block size to guarantee termination.
        block_bytes *= 2 if anchor_bytes == length else 1
        anchor_bytes = length

    runs = union_all(duplicate_runs)
    spans = runs.groupBy("doc").agg(
        sort_array(collect_set(array("start", "end"))).alias("spans")
    )
    # Documents with nothing to remove bypass the join to avoid a shuffle.
    affected_docs = runs.select("doc")
    # Force a sort-merge join: Spark estimates the spans from the compressed runs, and would broadcast far more than it expects.
    with_spans = lookup_join(
        bloom_semi_join(texts, affected_docs), spans.hint("merge"), "doc", "left"
    )
    with_spans = with_spans.unionByName(
        bloom_anti_join(texts, affected_docs), allowMissingColumns=True
    )
    with_spans = with_spans.select(
        extract_document_id("doc").alias("doc_id"), "text", "spans"
    )
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return with_spans.mapInArrow(_remove_spans, schema)


def _find_candidate_ranges(
    fragments: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Find the ranges ``[start, end)`` of window offsets that may be duplicates and share a ``home`` partition."""
    find_anchors = partial(_find_anchors, length=length, anchor_bytes=anchor_bytes)
    anchors = fragments.select("doc.id", "origin", "text").mapInArrow(
        find_anchors, "anchor bigint, id bigint, origin bigint, extent bigint"
    )
    start = expr(f"extent DIV {length}")
    region = xxhash64("id", floor(start / _BUCKET_BYTES))
    anchor_partitions = (
        anchors.groupBy("anchor")
        .agg(F.min(region).alias("home"), n_rows())
        .filter("n_rows > 1")
    )
    shared_anchors = salted_join(
        anchors, anchor_partitions, ["anchor"], ["id", "extent"]
    )

    segment_keys = ["id", "origin", "home", "stretch"]
    window_spec = Window.partitionBy(*segment_keys).orderBy("start")
    follows_gap = col("start") > lag("end").over(window_spec)
    return (
        shared_anchors.withColumn("stretch", floor(start / _PIECE_BYTES))
        .repartition(*segment_keys)
        .withColumns({"start": start, "end": start + col("extent") % length + 1})
        .withColumn(
            "run",
            count_if(follows_gap).over(
                window_spec.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*segment_keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("id", "origin", "home", "start", "end")
    )


def _build_blocks(
    fragments: DataFrame, ranges: DataFrame, length: int, block_bytes: int
) -> DataFrame:
    """Extract the text of ``ranges`` as :class:`_TextFragment` rows, partitioned and sorted by ``home`` and ``part``."""
    ranges = store(ranges, "shared-ranges")
    n_parts = ceil(F.sum(col("end") - col("start") + length - 1) / block_bytes)
    partition_sizes = ranges.groupBy("home").agg(n_parts.alias("n_parts"), n_rows())
    part = pmod(xxhash64("id", "start"), col("n_parts"))
    slices = (
        salted_join(ranges, partition_sizes, ["home"], ["id", "start"])
        .groupBy("id", "origin")
        .agg(collect_list(array("home", part, "n_parts", "start", "end")).alias("cuts"))
    )
    candidates = bloom_semi_join(
        fragments.select("doc.*", "origin", "text"), ranges.select("id", "origin")
    )
    with_slices = lookup_join(candidates, slices, ["id", "origin"])
    schema = "home bigint, part bigint, divided boolean, id bigint, version bigint, origin bigint, text binary"
    partitioned = with_slices.mapInArrow(
        partial(_extract_fragments, length=length), schema
    ).repartition("home", "part")
    return partitioned.sortWithinPartitions("home", "part", "id", "version", "origin")


def _find_anchors(
    batches: Iterable[pa.RecordBatch], length: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Find runs of consecutive windows that share an anchor. A run has at most ``length`` windows.

    These rows take more shuffle space than the text, so each run's range is packed into one integer,
    ``extent``, computed as ``start * length + (n_windows - 1)``.
    """
    for batch in split_batches(batches, max_bytes=1 << 17):
        texts = batch["text"].to_pylist()
        offsets = sizes_to_offsets(map(len, texts))
        hashes = sliding_uint64(b"".join(texts))[: offsets[-1] - 7] * GOLDEN_GAMMA
        for shift in _doubling_shifts(8, anchor_bytes):
            hashes = (
                (hashes[:-shift] >> 29 ^ hashes[:-shift]) + hashes[shift:]
            ) * GOLDEN_GAMMA
        # Store the position in the low 32 bits so that a window and a later duplicate never collapse into one row.
        minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        for shift in _doubling_shifts(1, length - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])

        is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
        is_run_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_run_start)
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(minimizers)),
            offsets[row_indices + 1] - length + 1,
        )
        origins = batch["origin"].to_numpy()[row_indices]
        yield pa.record_batch(
            {
                "anchor": hashes[minimizers[starts] & 0xFFFFFFFF].view(np.int64),
                "id": batch["id"].take(row_indices),
                "origin": origins,
                "extent": (starts - offsets[row_indices] + origins) * length
                + ends
                - starts
                - 1,
            }
        ).filter(starts < ends)


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that combine values over ``width`` positions into values over ``target_width`` positions."""
    while width < target_width:
        shift = min(width, target_width - width)
        width += shift
        yield shift


def _extract_fragments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        fragments = [
            _TextFragment(
                partition_key,
                part,
                n_parts > 1,
                doc_id,
                version,
                start,
                text[start - origin : end - origin + length - 1],
            )
            for doc_id, version, origin, text, slices in iter_rows([batch])
            for partition_key, part, n_parts, start, end in slices
        ]
        yield pa.record_batch(
            [pa.array(column) for column in zip(*fragments)],
            names=_TextFragment._fields,
        )


def _search_blocks(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Search each complete ``(home, part)`` group for duplicates, batching small groups into one block."""
    distinct_fragments = (_TextFragment(*row) for row, _ in groupby(iter_rows(batches)))
    block, size = [], 0
    for _, part in groupby(
        distinct_fragments, lambda fragment: (fragment.home, fragment.part)
    ):
        for fragment in part:
            block.append(fragment)
            size += len(fragment.text)
        if size >= _SMALLEST_BLOCK or block[-1].divided:
            yield from _search_block(block, length)
            block, size = [], 0
    yield from _search_block(block, length)


def _search_block(
    block: Sequence[_TextFragment], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans covered by duplicate windows, then the first occurrences in split partitions with their text."""
    text = np.frombuffer(b"".join(fragment.text for fragment in block), np.uint8)
    if not len(text):
        return
    sizes = np.array([len(fragment.text) for fragment in block])
    offsets = sizes_to_offsets(sizes)
    fragment_indices = np.repeat(np.arange(len(block)), sizes)
    doc_offsets = np.arange(len(text)) + np.repeat(
        [fragment.origin for fragment in block] - offsets[:-1], sizes
    )
    is_window_start = np.arange(len(text)) <= np.repeat(offsets[1:] - length, sizes)
    ranks = {
        doc: rank
        for rank, doc in enumerate(
            sorted({(fragment.id, fragment.version) for fragment in block})
        )
    }
    corpus_order = (
        np.repeat(
            [ranks[fragment.id, fragment.version] << 32 for fragment in block], sizes
        )
        + doc_offsets
    )

    suffixes = build_suffix_array(text, length)
    windows = suffixes[is_window_start[suffixes]]
    is_group_start = compute_lcp_array(text, windows, length) < length
    positions = corpus_order[windows]
    first_positions = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[windows[positions > first_positions]] = True
    is_unresolved = (
        is_window_start
        & ~is_duplicate
        & np.repeat([fragment.divided for fragment in block], sizes)
    )

    doc_keys = pa.array(
        [{"id": fragment.id, "version": fragment.version} for fragment in block]
    )
    for mask in (is_duplicate, is_unresolved):
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        starts, ends = boundaries[::2], boundaries[1::2] + length - 1
        texts = [
            text[start:end].tobytes() if mask is is_unresolved else None
            for start, end in zip(starts, ends)
        ]
        yield pa.record_batch(
            {
                "doc": doc_keys.take(fragment_indices[starts]),
                "start": doc_offsets[starts],
                "end": doc_offsets[starts] + ends - starts,
                "undecided": pa.array(texts, pa.binary()),
            }
        )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_list_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in split_batches(batches):
        texts = batch["text"].to_pylist()
        removed_spans = [
            _merge_spans(spans or ()) for spans in batch["spans"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "removed": pa.array(removed_spans, span_list_type),
                "kept": pa.array(
                    map(_bytes_outside_spans, texts, removed_spans), pa.binary()
                ),
            }
        )


def _merge_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            start, previous_end = merged.pop()
            end = max(end, previous_end)
        merged.append((start, end))
    return merged


def _bytes_outside_spans(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
