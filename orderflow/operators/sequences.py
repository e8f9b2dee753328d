"""Skew-tolerant ``lag`` and ``lead`` that avoid sorting a long sequence in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, shiftright, struct

from orderflow.operators.relational import union_all
from orderflow.operators.skew import split_and_repartition
from orderflow.session import materialize

# Takes a DataFrame that is unique by key and the named integer position column, and adds the
# adjacent rows of the same key as the structs ``previous`` and ``next``.
WithNeighbours = Callable[[DataFrame, str], DataFrame]

# Bits of the 64-bit position consumed by each block level; the final level covers the remaining 24.
_BLOCK_BITS = (16, 24)


def apply_with_neighbours(
    df: DataFrame, key: str, transform: Callable[[DataFrame, WithNeighbours], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which must process keys independently, passing it a function that adds adjacent rows.

    Non-skewed keys use ``lag`` and ``lead`` partitioned by key, and their whole transform shares one
    shuffle. For hot keys, each window covers a block of 65,536 positions, and adjacent blocks are
    then linked through their first and last rows. Both strategies give the same result.
    """
    strategies = (
        partial(_with_neighbours_by_key, key),
        partial(_with_neighbours_by_block, key),
    )
    return union_all(
        transform(part, strategy)
        for part, strategy in zip(split_and_repartition(df, key), strategies)
    )


def _with_neighbours_by_key(key: str, rows: DataFrame, position: str) -> DataFrame:
    row = _row_struct(rows, key, position)
    return _with_lag_and_lead(rows, Window.partitionBy(key).orderBy(position), row, row)


def _with_neighbours_by_block(key: str, rows: DataFrame, position: str) -> DataFrame:
    row = _row_struct(rows, key, position)
    return _link_across_blocks(
        materialize(rows, "long-sequences"), key, col(position), row, row, _BLOCK_BITS
    )


def _row_struct(rows: DataFrame, key: str, position: str) -> Column:
    return struct(
        position, *(name for name in rows.columns if name not in (key, position))
    )


def _with_lag_and_lead(
    spans: DataFrame, window: WindowSpec, first_row: Column, last_row: Column
) -> DataFrame:
    """Add the preceding span's ``last_row`` as ``previous`` and the following span's ``first_row`` as ``next``."""
    return spans.withColumns(
        {"previous": lag(last_row).over(window), "next": lead(first_row).over(window)}
    )


def _link_across_blocks(
    spans: DataFrame,
    key: str,
    position: Column,
    first_row: Column,
    last_row: Column,
    block_bits: Sequence[int],
) -> DataFrame:
    """Link adjacent spans within each block, and recursively link the blocks as the spans of the next level."""
    if not block_bits:
        return _with_lag_and_lead(
            spans, Window.partitionBy(key).orderBy(position), first_row, last_row
        )

    block_col = f"_block_{len(block_bits)}"
    spans = spans.withColumn(block_col, shiftright(position, block_bits[0]))
    blocks = spans.groupBy(key, block_col).agg(
        F.min(first_row).alias("_first"), F.max(last_row).alias("_last")
    )
    boundaries = _link_across_blocks(
        blocks, key, col(block_col), col("_first"), col("_last"), block_bits[1:]
    )
    boundaries = boundaries.select(
        key, block_col, col("previous").alias("_before"), col("next").alias("_after")
    )
    return (
        _with_lag_and_lead(
            spans,
            Window.partitionBy(key, block_col).orderBy(position),
            first_row,
            last_row,
        )
        .join(boundaries, [key, block_col], "left")
        .withColumns(
            {
                "previous": coalesce("previous", "_before"),
                "next": coalesce("next", "_after"),
            }
        )
        .drop(block_col, "_before", "_after")
    )
