"""Near-duplicate removal using fast similarity sketches, LSH banding and exact verification.

Documents whose sketches match in a band share a *bucket*. Two stages avoid all-pairs comparison:

1. Compare every member with its bucket's most central member. This resolves duplicate clusters
   of any size with a few comparisons per document.
2. Run an exact prefix-filter join on members of buckets that still span several clusters, to find
   all edges between clusters. Documents that only share a passage differ in their rarest
   shingles, so they never become candidate pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    greatest,
    least,
    max_by,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from orderflow.llm.arrays import (
    GOLDEN_GAMMA,
    to_hash_list_array,
    mix64,
    iter_rows,
    split_batches,
)
from orderflow.llm.clusters import contract_edges, find_connected_components, relabelled
from orderflow.llm.frames import (
    DOCUMENT_KEY,
    extract_document_id,
    to_keyed_bytes,
    to_keyed_rows,
    n_rows,
    salted_join,
    store,
)
from orderflow.llm.shingles import exact_shingles, shingle_sets
from orderflow.operators.relational import lookup_join

BAND_ROWS = 5

# Probability that two documents exactly at the threshold share no bucket. It drops sharply above the threshold.
MISS_PROBABILITY = 1e-6

_PARITY_WORDS = 8
_EMPTY_BIN = np.uint64(2**64 - 1)


def find_near_duplicates(
    docs: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Cluster near-duplicate documents as the connected components of their similarity graph.

    Two documents share an edge if the Jaccard similarity of their sets of ``width``-word shingles is
    at least ``min_percent``. Words are split on ASCII whitespace, and A-Z is lowercased.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the cluster's smallest id) and ``kept``
    (whether the row has that id) for every input row.

    A text with fewer than ``width`` words is a single shingle. Null texts and texts without words
    match nothing. Long texts are not truncated. Rows with the same id are each compared by their
    own text, and null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    sketches, representatives = _find_representatives(docs, width, min_percent)
    labelled = lookup_join(sketches, representatives, "doc", "left").withColumn(
        "leader", coalesce("leader", "doc")
    )
    return labelled.select(
        extract_document_id("doc").alias("doc_id"),
        "n_shingles",
        extract_document_id("leader").alias("component_id"),
        (col("doc.id") == col("leader.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep one row, with all its columns, per :func:`find_near_duplicates` cluster. Also drops exact duplicates."""
    _, representatives = _find_representatives(docs, width, min_percent)
    duplicates = representatives.filter(col("doc") != col("leader")).select("doc")
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("tie_break"))
    keyed_rows = to_keyed_rows(docs).withColumn(
        "tie_break", to_json(col("row").dropFields("text"))
    )
    return (
        keyed_rows.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .join(duplicates, "doc", "left_anti")
        .select("row.*")
    )


def band_count(min_percent: int) -> int:
    """Return the minimum number of bands that keeps the false negative rate below :data:`MISS_PROBABILITY`."""
    band_miss_probability = 1 - (min_percent / 100) ** BAND_ROWS
    return (
        math.ceil(math.log(MISS_PROBABILITY) / math.log(band_miss_probability))
        if band_miss_probability
        else 1
    )


def compute_similarity_sketches(
    shingles: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute one row of ``n_bins`` minima per set (Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching").

    Each pass hashes every shingle to a bin. Values from earlier passes take precedence, so a set
    is finished as soon as all its bins are filled. After ``n_bins`` passes, each further pass
    targets one fixed bin, which fills every coordinate even for a single shingle. Two sketches
    match in a bin with probability equal to their Jaccard similarity, with Chernoff concentration.
    """
    sketches = np.full((len(sizes), n_bins), _EMPTY_BIN)
    unfinished = np.flatnonzero(sizes)
    seeds = mix64(np.arange(1, 2 * n_bins + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    for pass_index, seed in enumerate(seeds):
        if not len(unfinished):
            break
        hashes = mix64(shingles ^ seed)
        bins = (
            ((hashes >> 32) * n_bins >> 32).view(np.int64)
            if pass_index < n_bins
            else pass_index - n_bins
        )
        flat_indices = np.repeat(unfinished * n_bins, sizes[unfinished]) + bins
        np.minimum.at(
            sketches.reshape(-1), flat_indices, hashes & 0xFFFFFFFF | pass_index << 32
        )
        has_empty_bins = sketches[unfinished].max(axis=1) == _EMPTY_BIN
        shingles = shingles[np.repeat(has_empty_bins, sizes[unfinished])]
        unfinished = unfinished[has_empty_bins]
    return sketches


def _find_representatives(
    docs: DataFrame, width: int, min_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row's sketch, and a mapping from each matched ``doc`` to its cluster's smallest key (``leader``)."""
    if width < 1 or not 50 <= min_percent <= 100:
        raise ValueError("width must be positive, and min_percent between 50 and 100")
    texts = to_keyed_bytes(docs)
    compute_sketches = partial(
        _sketch_batches, width=width, n_bands=band_count(min_percent)
    )
    sketch_schema = f"doc {DOCUMENT_KEY}, n_shingles bigint, buckets array<bigint>"
    sketches = store(texts.mapInArrow(compute_sketches, sketch_schema), "sketches")

    members = store(_find_bucket_members(sketches), "bucket-members")
    member_texts = store(
        texts.dropDuplicates(["doc"]).join(members, "doc", "left_semi"), "member-texts"
    )
    verify_pairs = partial(
        _verified, texts=member_texts, width=width, min_percent=min_percent
    )
    components = find_connected_components(verify_pairs(_generate_star_pairs(members)))

    unresolved = _find_unresolved_members(members, components).join(member_texts, "doc")
    cross_cluster_edges = store(
        verify_pairs(_generate_prefix_pairs(unresolved, width, min_percent)),
        "further-links",
    )
    if not cross_cluster_edges.isEmpty():
        merged = find_connected_components(
            contract_edges(cross_cluster_edges, components)
        )
        components = store(
            relabelled(components, merged).union(
                merged.join(components, "doc", "left_anti")
            ),
            "components",
        )

    representatives = components.groupBy("component").agg(
        F.min("doc").alias("leader"), n_rows()
    )
    return sketches, store(
        salted_join(components, representatives, ["component"], ["doc"]).select(
            "doc", "leader"
        ),
        "leaders",
    )


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return each ``doc`` in a shared bucket, with its shared ``buckets`` and their total size as ``centrality``."""
    doc_buckets = sketches.select("doc", explode("buckets").alias("bucket"))
    shared_buckets = doc_buckets.groupBy("bucket").agg(n_rows()).filter("n_rows > 1")
    members = salted_join(doc_buckets, shared_buckets, ["bucket"], ["doc"]).groupBy(
        "doc"
    )
    return members.agg(
        collect_set("bucket").alias("buckets"), F.sum("n_rows").alias("centrality")
    )


def _generate_star_pairs(members: DataFrame) -> DataFrame:
    doc_buckets = members.select(
        "doc", "centrality", explode("buckets").alias("bucket")
    )
    centres = doc_buckets.groupBy("bucket").agg(
        F.max(struct("centrality", "doc"))["doc"].alias("other"), n_rows()
    )
    return (
        salted_join(doc_buckets, centres, ["bucket"], ["doc"])
        .filter("doc != other")
        .select("doc", "other")
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return each ``doc``, with its ``group``, that may share a bucket with an uncompared member of another cluster."""
    doc_buckets = members.join(components, "doc", "left").select(
        "doc",
        xxhash64(coalesce("component", "doc")).alias("group"),
        explode("buckets").alias("bucket"),
    )
    mixed_buckets = (
        doc_buckets.groupBy("bucket")
        .agg(n_rows(), _spans_groups())
        .filter("n_rows > 2 AND spans_groups")
    )
    return (
        salted_join(doc_buckets, mixed_buckets, ["bucket"], ["doc"])
        .select("doc", "group")
        .distinct()
    )


def _spans_groups() -> Column:
    return (F.min("group") != F.max("group")).alias("spans_groups")


def _generate_prefix_pairs(docs: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Generate cross-cluster candidate pairs by prefix filtering. The bounds are exact, so no match is missed."""
    prefixes = store(_build_prefixes(docs, width, min_percent), "prefixes")
    # Every pair has a document outside the shingle's largest cluster, so that cluster is never joined with itself.
    group_sizes = prefixes.groupBy("shingle", "group").count()
    largest_groups = group_sizes.groupBy("shingle").agg(
        max_by("group", "count").alias("largest"), F.sum("count").alias("n_rows")
    )
    probe_prefixes = salted_join(prefixes, largest_groups, ["shingle"], ["doc"]).filter(
        "`group` != largest"
    )

    other_prefixes = prefixes.select(
        "shingle", struct("doc", "group", "size", "reach", "parity").alias("other")
    )
    total_size = col("size") + col("other.size")
    # Each differing parity bit implies at least one shingle in the symmetric difference of the two sets.
    hamming_distance = sum(
        bit_count(col("parity")[word].bitwiseXOR(col("other.parity")[word]))
        for word in range(_PARITY_WORDS)
    )
    max_overlap = least(
        "reach", "other.reach", shiftright(total_size - hamming_distance, 1)
    )
    pairs = probe_prefixes.join(other_prefixes, "shingle").filter(
        (col("group") != col("other.group"))
        & _meets_jaccard_threshold(max_overlap, total_size, min_percent)
    )
    return pairs.select(
        greatest("doc", "other.doc").alias("doc"),
        least("doc", "other.doc").alias("other"),
    )


def _build_prefixes(docs: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Return each document's prefix: the shingles that could be the rarest shared with a match in another cluster.

    A shingle's ``reach`` counts it and the document's more frequent shingles, which bounds the overlap in that case.
    """
    schema = f"doc {DOCUMENT_KEY}, group bigint, size bigint, shingles array<bigint>, parity array<bigint>"
    hashed_sets = store(
        docs.mapInArrow(partial(_hash_shingle_sets, width=width), schema),
        "shingle-sets",
    )
    shingles = hashed_sets.select(
        "doc", "group", "size", explode("shingles").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        n_rows(), _spans_groups(), F.min("size").alias("smallest")
    )
    shared_shingles = salted_join(
        shingles, shingle_stats.filter("spans_groups"), ["shingle"], ["doc"]
    )

    frequency_window = Window.partitionBy("doc").orderBy(desc("n_rows"), "shingle")
    max_overlap, size = col("reach"), col("size")
    prefixes = shared_shingles.withColumn(
        "reach", F.row_number().over(frequency_window).cast("bigint")
    ).filter(
        (100 * max_overlap >= min_percent * size)
        & _meets_jaccard_threshold(max_overlap, size + col("smallest"), min_percent)
    )
    return prefixes.select("shingle", "doc", "group", "size", "reach").join(
        hashed_sets.select("doc", "parity"), "doc"
    )


def _meets_jaccard_threshold(
    overlap: Column | int, total_size: Column | int, min_percent: int
) -> Column | bool:
    return 100 * overlap >= min_percent * (total_size - overlap)


def _verified(
    pairs: DataFrame, texts: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Filter ``pairs`` to those whose full, unhashed shingle sets meet the Jaccard threshold.

    The centre of a large cluster is the ``other`` of all its members, so the join is salted to avoid skew.
    """
    pairs = store(pairs.distinct(), "pairs")
    other_texts = (
        pairs.groupBy("other")
        .agg(n_rows())
        .join(texts.toDF("other", "other_text"), "other")
    )
    pairs_with_texts = salted_join(
        lookup_join(pairs, texts, "doc"), other_texts, ["other"], ["doc"]
    )
    verify = partial(_verify_candidate_pairs, width=width, min_percent=min_percent)
    return pairs_with_texts.mapInArrow(
        verify, f"doc {DOCUMENT_KEY}, other {DOCUMENT_KEY}"
    )


def _verify_candidate_pairs(
    batches: Iterable[pa.RecordBatch], width: int, min_percent: int
) -> Iterator[pa.RecordBatch]:
    get_shingles = lru_cache(maxsize=8)(
        lambda text: exact_shingles(text.lower(), width)
    )

    def is_similar(text: bytes, other: bytes) -> bool:
        left = get_shingles(text)
        right = get_shingles(other)
        return _meets_jaccard_threshold(
            len(left & right), len(left) + len(right), min_percent
        )

    for batch in split_batches(batches):
        texts = iter_rows([batch.select(["text", "other_text"])])
        yield batch.select(["doc", "other"]).filter(
            [text == other or is_similar(text, other) for text, other in texts]
        )


def _sketch_batches(
    batches: Iterable[pa.RecordBatch], width: int, n_bands: int
) -> Iterator[pa.RecordBatch]:
    bin_salts = mix64(np.arange(1, n_bands * BAND_ROWS + 1, dtype=np.uint64))
    for batch in split_batches(batches):
        shingles, sizes = _build_shingle_sets(batch, width)
        sketches = compute_similarity_sketches(shingles, sizes, n_bands * BAND_ROWS)[
            sizes > 0
        ]
        buckets = mix64(sketches ^ bin_salts).reshape(-1, BAND_ROWS).sum(axis=1)
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "n_shingles": sizes,
                "buckets": to_hash_list_array(buckets, n_bands * (sizes > 0)),
            }
        )


def _hash_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    n_bits = 64 * _PARITY_WORDS
    for batch in split_batches(batches):
        shingles, sizes = _build_shingle_sets(batch, width)
        bit_indices = np.repeat(np.arange(len(batch)) * n_bits, sizes) + (
            shingles % n_bits
        ).view(np.int64)
        parity = np.packbits(
            np.bincount(bit_indices, minlength=len(batch) * n_bits) & 1
        ).view(np.uint64)
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "group": batch["group"],
                "size": sizes,
                "shingles": to_hash_list_array(shingles, sizes),
                "parity": to_hash_list_array(
                    parity, np.full(len(batch), _PARITY_WORDS)
                ),
            }
        )


def _build_shingle_sets(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    return shingle_sets([text.lower() for text in batch["text"].to_pylist()], width)
