"""Skew handling that reuses one shuffle for all operations on a key without sending a hot key to one task.

Rows partitioned by a key can be deduplicated, aggregated and joined on it with no further shuffle.
That is the cheapest plan, but it cannot split a key across tasks, so the few hot keys are isolated
first. Functions that return a list give the non-skewed rows and, if there are any, the hot-key rows;
the caller applies the same transform to both and unions the results. Joins whose partitioning is not
reused salt their hot keys instead. Results never depend on which keys are classified as hot.

The sample that detects hot keys also estimates the row count, which determines the number of tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from orderflow.operators.relational import lookup_join, union_all
from orderflow.session import default_settings

HOT_ROWS = 10_000

# Caps the number of hot keys. Any key excluded by the cap holds under 0.01% of the rows.
MAX_HOT_KEYS = 10_000

PROBED_SHARE = 0.002

NUM_SALTS = 1024

ROWS_PER_TASK = 500_000


class _SkewProfile(NamedTuple):
    """A predicate for keys with about :data:`HOT_ROWS` rows or more, if any, and the task count for all rows."""

    is_hot: Column | None
    n_tasks: int


def estimate_shuffle_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the session's shuffle partition count, or a higher one if ``n_rows`` requires it."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(n_rows / ROWS_PER_TASK),
    )


def scale_shuffle_partitions(df: DataFrame) -> AbstractContextManager:
    """Return a context manager that scales shuffle partitions to the size of ``df``. Spark coalesces small ones."""
    return scale_shuffle_partitions_for_count(df.sparkSession, df.count())


def scale_shuffle_partitions_for_count(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager:
    """Like :func:`scale_shuffle_partitions`, but for a known row count."""
    n_partitions = estimate_shuffle_partitions(spark, n_rows)
    return default_settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                n_partitions
            )
        },
    )


def split_hot_keys(df: DataFrame, key: str) -> list[DataFrame]:
    """Split ``df`` into non-skewed and hot-key rows without repartitioning either."""
    return _split_by_skew(df, _probe_key_distribution(df, key))


def split_and_repartition(df: DataFrame, key: str) -> list[DataFrame]:
    """Return non-skewed rows partitioned by ``key``, and hot-key rows as is, to be aggregated before a shuffle."""
    profile = _probe_key_distribution(df, key)
    non_skewed, *hot_parts = _split_by_skew(df, profile)
    return [_repartition_by_keys(non_skewed, profile, key), *hot_parts]


def reduce_by_key(
    df: DataFrame, key: str, reducer: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Reduce to one row per key, partitioned by ``key`` even under skew so that a join can reuse the partitioning.

    Hot-key rows are pre-aggregated with ``reducer`` before the shuffle, so it must accept its own output.
    """
    profile = _probe_key_distribution(df, key)
    non_skewed, *hot_parts = _split_by_skew(df, profile)
    return reducer(
        _repartition_by_keys(
            union_all([non_skewed, *map(reducer, hot_parts)]), profile, key
        )
    )


def skew_join_parts(
    df: DataFrame, lookup: DataFrame, key: str, colocate: bool = False
) -> list[DataFrame]:
    """Inner join each part of ``df`` to a ``lookup`` with one row per key, using a broadcast join for hot keys.

    With ``colocate``, the non-skewed part always uses a sort-merge join, which leaves it partitioned by ``key``.
    """
    profile = _probe_key_distribution(df, key)
    non_skewed, *hot_parts = _split_by_skew(df, profile)
    right_df = lookup.hint("merge") if colocate else lookup
    if colocate and _exceeds_parallelism(df, profile):
        non_skewed = _repartition_by_keys(non_skewed, profile, key)
    return [
        non_skewed.join(right_df, key),
        *(
            part.join(broadcast(lookup.filter(profile.is_hot)), key)
            for part in hot_parts
        ),
    ]


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str,
    probed: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup``, salting rows whose first join key is hot or null with a hash of ``salt_by``.

    ``probed`` is an optional table to sample instead of ``df``, with the same keys but cheaper to scan.
    """
    profile = _probe_key_distribution(df if probed is None else probed, keys[0])
    return lookup_join(
        *_add_salt(df, lookup, profile, keys[0], [salt_by]), [*keys, "_salt"], how
    ).drop("_salt")


def salt_join_sides(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Sequence[str],
    probed: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a join on ``key`` and ``_salt``, with ``df`` already partitioned by those columns.

    Rows whose key is null, or hot in ``probed``, are salted with a hash of ``salt_by``.
    An aggregation that also groups by both columns then shares one shuffle with the join.
    """
    profile = _probe_key_distribution(probed, key)
    n_salts = min(
        NUM_SALTS,
        4 * max(profile.n_tasks, df.sparkSession.sparkContext.defaultParallelism),
    )
    df, lookup = _add_salt(df, lookup, profile, key, salt_by, n_salts)
    return _repartition_by_keys(df, profile, key, "_salt"), lookup


def _add_salt(
    df: DataFrame,
    lookup: DataFrame,
    profile: _SkewProfile,
    key: str,
    salt_by: Sequence[str],
    n_salts: int = NUM_SALTS,
) -> tuple[DataFrame, DataFrame]:
    is_hot = lit(False) if profile.is_hot is None else profile.is_hot
    salt = when(
        is_hot | col(key).isNull(), pmod(F.hash(*salt_by), lit(n_salts))
    ).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0)))
    return df.withColumn("_salt", salt), lookup.withColumn("_salt", exploded_salts)


def _split_by_skew(df: DataFrame, profile: _SkewProfile) -> list[DataFrame]:
    return (
        [df]
        if profile.is_hot is None
        else [df.filter(~profile.is_hot), df.filter(profile.is_hot)]
    )


def _exceeds_parallelism(df: DataFrame, profile: _SkewProfile) -> bool:
    return profile.n_tasks > df.sparkSession.sparkContext.defaultParallelism


def _repartition_by_keys(df: DataFrame, profile: _SkewProfile, *keys: str) -> DataFrame:
    """Repartition by ``keys``. Without an explicit count, AQE would give a task millions of rows that compress well."""
    return (
        df.repartition(profile.n_tasks, *keys)
        if _exceeds_parallelism(df, profile)
        else df.repartition(*keys)
    )


def _probe_key_distribution(df: DataFrame, key: str) -> _SkewProfile:
    """Estimate skew by sampling ``key`` in a single scan. The rollup adds the sample total under the null key."""
    counts = df.select(key).sample(PROBED_SHARE, seed=0).dropna().rollup(key).count()
    hot_keys_df = counts.filter(col("count") >= HOT_ROWS * PROBED_SHARE).orderBy(
        desc("count")
    )
    hot_counts = dict(hot_keys_df.take(MAX_HOT_KEYS + 1))
    n_tasks = math.ceil(hot_counts.pop(None, 0) / PROBED_SHARE / ROWS_PER_TASK)
    return _SkewProfile(
        col(key).isNotNull() & col(key).isin(list(hot_counts)) if hot_counts else None,
        n_tasks,
    )
