"""Mix sources to target weights using Poisson resampling.

A source's sampling *rate* is the expected number of copies of each of its documents needed for the
source to reach its target share of the text. Each document's copy count is sampled from a Poisson
distribution with that mean. Sampling is hash-based, so task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from orderflow.llm.frames import (
    create_literal_table,
    n_rows,
    salted_join,
    store,
    text_or_empty,
)
from orderflow.operators.relational import lookup_join

MAX_BROADCAST_BYTES = 8 << 20
PARTITION_BYTES = 32 << 20

# Above this rate, copies are split into blocks and repartitioned before exploding, to limit the fan-out per task.
COPIES_PER_TASK = 16


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return the output of :func:`replicate` in the same order, with exactly the columns of ``docs``."""
    return replicate(docs, weights, exponent, epochs, seed).select("row.*")


def replicate(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents so that each ``source`` gets its share of ``epochs`` times the corpus size.

    Shares are proportional to ``weights``. Sources missing from ``weights`` are dropped, and weights
    for unknown sources are ignored. Without ``weights``, shares are proportional to source size raised
    to ``exponent``, which downweights large sources. Returns one row per copy: the document as ``row``,
    its source's ``rate``, the zero-based ``copy`` index, and ``position``, a hash between 0 and 1 by
    which the result is globally sorted.

    A document's size is its text length in bytes plus one, so null and empty texts are included. A null
    source is treated as its own source. Rows with the same id, source and text get the same copy count
    and positions. Input column names cannot collide with internal ones, and empty input returns no rows.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("epochs and weights must not be negative")
    hashed_docs = docs.select(
        col("source").cast("string").alias("source"),
        (octet_length(text_or_empty()) + 1).alias("size"),
        xxhash64(lit(seed), "doc_id", "source", text_or_empty()).alias("draw"),
        struct("*").alias("row"),
    )
    rates = _compute_sampling_rates(hashed_docs, weights, exponent, epochs)
    rate_table_bytes, output_bytes, max_rate = (
        rates.agg(
            F.sum(coalesce(octet_length("source"), lit(0)) + 64),
            F.sum(col("size") * col("rate")),
            F.max("rate"),
        )
        .fillna(0)
        .first()
    )

    if rate_table_bytes <= MAX_BROADCAST_BYTES:
        with_rates = lookup_join(
            hashed_docs,
            broadcast(rates.select("source", "rate")),
            "source",
            nulls_match=True,
        )
    else:
        with_rates = salted_join(hashed_docs, rates.drop("size"), ["source"], ["draw"])
    copy_count_udf = arrow_udf(_sample_copy_counts, "bigint")
    with_counts = with_rates.select(
        "row",
        "draw",
        "rate",
        copy_count_udf(_hash_to_uniform(col("draw")), "rate").alias("n_copies"),
    )

    copies = _explode_copies(
        with_counts.filter(col("rate") <= COPIES_PER_TASK), lit(0), col("n_copies")
    )
    if max_rate > COPIES_PER_TASK:
        high_rate_docs = with_counts.filter(col("rate") > COPIES_PER_TASK)
        blocks = _explode_copies(
            high_rate_docs, lit(0), col("n_copies"), COPIES_PER_TASK
        ).repartition("draw", "copy")
        copies = copies.union(
            _explode_copies(
                blocks, col("copy"), least("n_copies", col("copy") + COPIES_PER_TASK)
            )
        )

    # Positions are uniformly distributed, so equal-width ranges give balanced partitions without a sampling pass.
    n_partitions = math.ceil(output_bytes / PARTITION_BYTES) or 1
    with_positions = copies.select(
        "row",
        "rate",
        "copy",
        _hash_to_uniform(xxhash64("draw", "copy")).alias("position"),
    )
    return with_positions.repartitionById(
        n_partitions, (col("position") * n_partitions).cast("int")
    ).sortWithinPartitions("position")


def poisson_quantiles(probabilities: np.ndarray, mean: float) -> np.ndarray:
    """Compute the inverse Poisson CDF, working in log space to avoid underflow for large means."""
    if mean <= 0:
        return np.zeros(len(probabilities), np.int64)
    # Counts further from the mean have negligible probability at double precision.
    max_deviation = 12 * math.sqrt(mean) + 20
    counts = np.arange(max(0, int(mean - max_deviation)), int(mean + max_deviation))
    log_mass = np.concatenate([[0], np.cumsum(np.log(mean / counts[1:]))])
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    return counts[np.searchsorted(cumulative / cumulative[-1], probabilities, "right")]


def _compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    epochs: float,
) -> DataFrame:
    sources = store(
        docs.groupBy("source").agg(F.sum("size").alias("size"), n_rows()),
        "source-sizes",
    )
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", lit(exponent)))
    else:
        weight_rows = [
            {"source": source, "weight": float(weight)}
            for source, weight in weights.items()
        ]
        target_weights = create_literal_table(
            docs.sparkSession, weight_rows, "source: string, weight: double"
        )
        sources = lookup_join(
            sources, target_weights, "source", nulls_match=True
        ).union(
            lookup_join(
                sources, target_weights, "source", "left_anti", nulls_match=True
            ).withColumn("weight", lit(0.0))
        )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    bytes_per_weight = epochs * total_size / total_weight if total_weight else 0.0
    return sources.withColumn(
        "rate", bytes_per_weight * col("weight") / col("size")
    ).drop("weight")


def _hash_to_uniform(digest: Column) -> Column:
    return shiftrightunsigned(digest, 11) / float(2**53)


def _explode_copies(
    df: DataFrame, start: Column, end: Column, step: int = 1
) -> DataFrame:
    """Explode each row into one row per ``copy`` index from ``start`` (inclusive) to ``end`` (exclusive)."""
    return df.withColumn(
        "copy", explode(when(start < end, sequence(start, end - 1, lit(step))))
    )


def _sample_copy_counts(probabilities: pa.Array, rates: pa.Array) -> pa.Array:
    probabilities = probabilities.to_numpy()
    rates = rates.to_numpy()
    counts = np.zeros(len(rates), np.int64)
    for rate in np.unique(rates):
        counts[rates == rate] = poisson_quantiles(probabilities[rates == rate], rate)
    return pa.array(counts)
