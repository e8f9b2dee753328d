"""Benchmark decontamination using size-partitioned MinHash containment search.

Jaccard similarity between a short benchmark item and a long document is close to zero, so comparing
their sketches does not work. Containment is asymmetric: each of an item's smallest shingle hashes
occurs in a document with probability equal to the fraction of the item that the document contains.
Items are partitioned by size, and each partition uses the shortest signature that is safe for its
largest item. Every document shingle is probed against the signatures, and candidates are verified
by exact containment. Items shorter than one shingle use their word count as the shingle width.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lit,
    struct,
)

from orderflow.llm.arrays import (
    sizes_to_offsets,
    to_hash_list_array,
    positions_in_runs,
    iter_rows,
    split_batches,
)
from orderflow.llm.frames import (
    DOCUMENT_KEY,
    extract_document_id,
    to_keyed_bytes,
    to_keyed_rows,
    store,
)
from orderflow.llm.shingles import exact_shingles, shingle_hashes, shingle_sets
from orderflow.operators.relational import lookup_join

# False negative probability for a long item whose containment is right at the threshold.
MISS_PROBABILITY = 1e-9

# Caps the broadcast Bloom filter at 32 MB. A fuller filter adds false positives, but never false negatives.
MAX_FILTER_WORDS = 1 << 22

_FILTER_SHIFTS = (28, 34, 40, 46)
_ITEMS_PER_CHECK = 256

_ASCII_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Punctuation and whitespace from the Latin-1, General Punctuation and CJK blocks.
_WIDE_PUNCTUATION = re.compile(r"[\xa0-\xbf\u2000-\u206f\u3000-\u303f]")


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, min_percent: int = 50
) -> DataFrame:
    """Check each document against a ``benchmark`` with ``item_id`` and ``text`` columns.

    A document contains an item if at least ``min_percent`` of the item's distinct ``width``-word
    shingles occur anywhere in its text, ignoring case and punctuation.
    Returns one row per input row with ``doc_id``, ``contaminated``, the number of contained items
    ``n_items``, and the ``item_id`` and ``containment`` of the best match (ties go to the smallest
    id; null and 0 if there is no match).

    Texts that are null or have no words never match. An item with fewer than ``width`` words matches
    wherever its words appear consecutively, so a common phrase flags every document that uses it.
    Duplicate items count once, rows that share an id are evaluated independently, and null ids stay
    null. Other columns are ignored. An empty benchmark flags no documents, and empty input returns
    no rows.
    """
    sort_key = struct((-col("containment")).alias("lack"), "item")
    match_summary = (
        _find_contained_items(docs, benchmark, width, min_percent)
        .groupBy("doc")
        .agg(
            count("*").alias("n_items"),
            F.min(sort_key)["item"].alias("item"),
            F.max("containment").alias("containment"),
        )
    )
    return lookup_join(to_keyed_bytes(docs), match_summary, "doc", "left").select(
        extract_document_id("doc").alias("doc_id"),
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        extract_document_id("item").alias("item_id"),
        coalesce("containment", lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, min_percent: int = 50
) -> DataFrame:
    """Drop the rows flagged by :func:`detect_contamination`, preserving all columns."""
    contaminated = store(
        _find_contained_items(docs, benchmark, width, min_percent)
        .select("doc")
        .distinct(),
        "contaminated",
    )
    return lookup_join(to_keyed_rows(docs), contaminated, "doc", "left_anti").select(
        "row.*"
    )


def normalize_words(text: bytes) -> bytes:
    """Lowercase the text and replace punctuation with spaces."""
    if not text.isascii():
        text = _WIDE_PUNCTUATION.sub(
            " ", text.decode(errors="replace").lower()
        ).encode()
    return text.lower().translate(_ASCII_PUNCTUATION)


def signature_length(partition: int, min_percent: int) -> int:
    """Return the MinHash signature length for an item with up to ``2 ** partition`` shingles.

    The length is one more than the number of shingles a matching document can be missing, which rules
    out false negatives. For long items it is capped at the length required by :data:`MISS_PROBABILITY`.
    """
    max_missing = 2**partition * (100 - min_percent) // 100
    if not max_missing:
        return 1
    return min(
        max_missing + 1,
        math.ceil(math.log(MISS_PROBABILITY) / math.log(1 - min_percent / 100)),
    )


def _find_contained_items(
    docs: DataFrame, benchmark: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return the (``doc``, ``item``) pairs whose exact ``containment`` meets the threshold."""
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError("width must be positive, and min_percent between 1 and 100")
    signature_fn = partial(_compute_signatures, width=width, min_percent=min_percent)
    item_schema = f"item {DOCUMENT_KEY}, words binary, width bigint, needed bigint, signature array<bigint>"
    items = store(
        to_keyed_bytes(benchmark, "item_id")
        .distinct()
        .mapInArrow(signature_fn, item_schema),
        "signatures",
    )
    index = items.select("item", "needed", explode("signature").alias("hash"))

    widths = [row.width for row in items.select("width").distinct().collect()]
    probe_fn = partial(
        _probe_bloom_filter, widths=widths or [width], known=_build_bloom_filter(index)
    )
    probed = to_keyed_bytes(docs).mapInArrow(
        probe_fn, f"doc {DOCUMENT_KEY}, text binary, hashes array<bigint>"
    )
    candidate_docs = store(probed.dropDuplicates(["doc"]), "suspects")
    hits = candidate_docs.select(
        "doc", explode(array_distinct("hashes")).alias("hash")
    ).join(index, "hash")
    candidate_pairs = (
        hits.groupBy("doc", "item", "needed")
        .count()
        .filter("count >= needed")
        .select("doc", "item")
    )

    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("item"))
    item_chunks = (
        lookup_join(candidate_pairs, items.select("item", "words", "width"), "item")
        .withColumn("check", floor(row_number / _ITEMS_PER_CHECK))
        .groupBy("doc", "check")
        .agg(collect_list(struct("item", "words", "width")).alias("items"))
    )
    verify_fn = partial(_verify_containment, min_percent=min_percent)
    with_text = item_chunks.join(candidate_docs, "doc").select("doc", "text", "items")
    return with_text.mapInArrow(
        verify_fn, f"doc {DOCUMENT_KEY}, item {DOCUMENT_KEY}, containment double"
    )


def _build_bloom_filter(index: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of the signature hashes as 64-bit words, to prune most probes before the join."""
    n_words = min(1 << (4 * index.count()).bit_length(), MAX_FILTER_WORDS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    word_masks = (
        index.groupBy(col("hash").bitwiseAND(n_words - 1))
        .agg(bit_or(expr(mask_expr)))
        .toArrow()
    )
    filter_words = np.zeros(n_words, np.int64)
    filter_words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return index.sparkSession.sparkContext.broadcast(filter_words.view(np.uint64))


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], width: int, min_percent: int
) -> Iterator[pa.RecordBatch]:
    partition_bounds = 2 ** np.arange(32)
    partition_lengths = np.array(
        [signature_length(partition, min_percent) for partition in range(32)]
    )
    for batch in split_batches(batches):
        texts = [normalize_words(text) for text in batch["text"].to_pylist()]
        widths = np.array(
            [min(len(text.split(maxsplit=width)), width) for text in texts], np.int64
        )
        for item_width in np.unique(widths[widths > 0]).tolist():
            row_indices = np.flatnonzero(widths == item_width)
            item_texts = [texts[i] for i in row_indices]
            hashes, sizes = shingle_sets(item_texts, item_width)
            lengths = np.minimum(
                partition_lengths[np.searchsorted(partition_bounds, sizes)], sizes
            )
            yield pa.record_batch(
                {
                    "item": batch["doc"].take(row_indices),
                    "words": pa.array(item_texts, pa.binary()),
                    "width": widths[row_indices],
                    "needed": np.maximum(
                        lengths - sizes * (100 - min_percent) // 100, 1
                    ),
                    "signature": to_hash_list_array(
                        hashes[positions_in_runs(sizes) < np.repeat(lengths, sizes)],
                        lengths,
                    ),
                }
            )


def _probe_bloom_filter(
    batches: Iterable[pa.RecordBatch], widths: list[int], known: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = [normalize_words(text) for text in batch["text"].to_pylist()]
        hashes, row_indices = map(
            np.concatenate,
            zip(*(_filter_shingles(texts, width, known.value) for width in widths)),
        )
        hit_counts = np.bincount(row_indices, minlength=len(texts))
        hashes_by_row = to_hash_list_array(
            hashes[np.argsort(row_indices, kind="stable")], hit_counts
        )
        yield batch.append_column("hashes", hashes_by_row).filter(hit_counts > 0)


def _filter_shingles(
    texts: list[bytes], width: int, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes that pass the Bloom filter ``known``, and the index of each one's source text."""
    hashes, sizes = shingle_hashes(texts, width)
    filter_words = known[(hashes & len(known) - 1).view(np.int64)]
    hit_indices = np.flatnonzero(filter_words)
    for shift in _FILTER_SHIFTS:
        hit_indices = hit_indices[
            filter_words[hit_indices] >> (hashes[hit_indices] >> shift & 63) & 1 == 1
        ]
    return (
        hashes[hit_indices],
        np.searchsorted(sizes_to_offsets(sizes), hit_indices, "right") - 1,
    )


def _verify_containment(
    batches: Iterable[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        matches = []
        for doc, text, items in iter_rows([batch]):
            normalized = normalize_words(text)
            doc_shingles = {
                width: exact_shingles(normalized, width)
                for width in {item["width"] for item in items}
            }
            for item in items:
                item_shingles = exact_shingles(item["words"], item["width"])
                if 100 * (
                    overlap := len(item_shingles & doc_shingles[item["width"]])
                ) >= min_percent * len(item_shingles):
                    matches.append(
                        {
                            "doc": doc,
                            "item": item["item"],
                            "containment": overlap / len(item_shingles),
                        }
                    )
        if matches:
            yield pa.RecordBatch.from_pylist(matches)
