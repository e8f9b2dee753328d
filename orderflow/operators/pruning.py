"""Range and Bloom filters that prune a large table by key at scan time, before any shuffle.

Both filters are bounded in size. They may return false positives, but never false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    expr,
    left,
    length,
    lit,
    shiftright,
    xxhash64,
)

from orderflow.operators.relational import lookup_join

MAX_RANGES = 32

# IDs that differ only in their trailing characters share a group. Past the limit, the lowest share one open range.
_RANGE_PREFIX_CHARS = 3
_MAX_NEIGHBOURHOODS = 10_000

_MAX_BLOOM_FILTER_WORDS = 1 << 22


def build_key_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate of up to :data:`MAX_RANGES` ranges covering the string ``key`` values in ``keys_df``.

    Predicate pushdown lets Parquet use its statistics to skip files and pages of a table sorted by ``key``.
    """
    key_col = col(key)
    prefix_groups = keys_df.groupBy(
        left(key_col, length(key_col) - _RANGE_PREFIX_CHARS)
    )
    bounds_df = (
        prefix_groups.agg(F.min(key).alias("low"), F.max(key).alias("high"))
        .select("low", "high")
        .dropna()
    )
    bounds = [
        tuple(row) for row in bounds_df.orderBy(desc("high")).take(_MAX_NEIGHBOURHOODS)
    ]
    if len(bounds) == _MAX_NEIGHBOURHOODS:
        bounds[-1] = ("", bounds[-1][1])
    bounds.sort()

    widest_gaps = sorted(
        range(1, len(bounds)),
        key=lambda i: len(commonprefix([bounds[i - 1][1], bounds[i][0]])),
    )
    split_points = sorted({0, *widest_gaps[: MAX_RANGES - 1], len(bounds)})
    chunks = (bounds[start:end] for start, end in pairwise(split_points))
    ranges = [
        f"`{key}` BETWEEN {_sql_string_literal(chunk[0][0])} AND {_sql_string_literal(max(high for _, high in chunk))}"
        for chunk in chunks
    ]
    return expr(" OR ".join([f"`{key}` IS NULL", *ranges]))


def bloom_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match ``keys_df`` on its columns, plus possible false positives.

    The Bloom filter built from ``keys_df`` stores one 64-bit word per row and has at most
    :data:`_MAX_BLOOM_FILTER_WORDS` rows, so it can always be broadcast. It stays selective up to
    about 50 million keys.
    """
    return _join_bloom_filter(df, keys_df, "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that :func:`bloom_semi_join` filters out."""
    return _join_bloom_filter(df, keys_df, "left_anti")


def exclude_keys(
    df: DataFrame, keys_df: DataFrame, nulls_match: bool = False
) -> DataFrame:
    """Anti join ``df`` on the columns of ``keys_df``, shuffling only the rows that pass :func:`bloom_semi_join`."""
    false_positives = lookup_join(
        bloom_semi_join(df, keys_df), keys_df, keys_df.columns, "left_anti", nulls_match
    )
    return bloom_anti_join(df, keys_df).unionByName(false_positives)


def _join_bloom_filter(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    key_hash = xxhash64(
        *(col(key).cast(df.schema[key].dataType) for key in keys_df.columns)
    )
    # Neither column is nullable, so Spark adds no null check to the semi join and builds one filter for both joins.
    word_index = key_hash.bitwiseAND(_MAX_BLOOM_FILTER_WORDS - 1)
    mask = (
        _bit_mask(key_hash, 32)
        .bitwiseOR(_bit_mask(key_hash, 38))
        .bitwiseOR(_bit_mask(key_hash, 44))
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        coalesce(bit_or(mask), lit(0)).alias("_bits")
    )
    return df.join(
        broadcast(bloom_df),
        [word_index == col("_word"), mask.bitwiseAND(col("_bits")) == mask],
        how,
    )


def _bit_mask(key_hash: Column, offset: int) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the six bits of ``key_hash`` starting at ``offset``."""
    bit_index = shiftright(key_hash, offset).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)


def _sql_string_literal(value: str) -> str:
    """Return ``value`` as a SQL literal, hex-encoded so that it needs no escaping."""
    return f"string(X'{value.encode().hex()}')"
