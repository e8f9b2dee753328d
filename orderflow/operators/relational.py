"""General-purpose relational operators that tolerate key skew."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc_nulls_last,
    equal_null,
    inline,
    lit,
    posexplode,
    rank,
    sort_array,
    struct,
    xxhash64,
)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` with few rows per key.

    Spark broadcasts the lookup only if it is under the broadcast threshold. Otherwise both sides
    are shuffled, and adaptive query execution (AQE) splits each skewed partition of ``df`` across
    several tasks. AQE does this only for a join with its own shuffles, not for one that shares
    its partitioning with an aggregation on the same key. Prefixing the join key with its hash
    forces those shuffles, and lets the sort-merge join sort on a number instead of a string.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    lookup_keys = [f"_lookup_{key}" for key in keys]
    lookup = lookup.select(
        *(
            col(key).cast(df.schema[key].dataType).alias(lookup_key)
            for key, lookup_key in zip(keys, lookup_keys)
        ),
        *(name for name in lookup.columns if name not in keys),
    )
    key_conditions = [
        equal_null(key, lookup_key) if nulls_match else col(key) == col(lookup_key)
        for key, lookup_key in zip(keys, lookup_keys)
    ]
    return df.join(
        lookup, [xxhash64(*keys) == xxhash64(*lookup_keys), *key_conditions], how
    ).drop(*lookup_keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs``, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_labels(
    dfs_by_label: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's label as ``label_col``."""
    return union_all(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def any_true(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true. Null is treated as false, so the result is safe to negate."""
    return reduce(
        lambda acc, condition: acc | condition.eqNullSafe(True), conditions, lit(False)
    )


def rank_in_group(
    df: DataFrame, keys: Sequence[str], measure: str, rank_col: str
) -> DataFrame:
    """Rank each group's rows by descending ``measure``. Ties share a rank, and nulls come last."""
    window = Window.partitionBy(*keys).orderBy(desc_nulls_last(measure))
    return df.withColumn(rank_col, rank().over(window).cast("bigint"))


def top_per_group(
    df: DataFrame, keys: Sequence[str], measure: str, rank_col: str, count: int = 1
) -> DataFrame:
    """Return the top ``count`` rows per group by ``measure``, including ties.

    Spark applies the limit in every task before the shuffle, so no task receives a whole group.
    """
    return rank_in_group(df, keys, measure, rank_col).filter(col(rank_col) <= count)


def explode_labelled_rows(
    label_col: str, columns_by_label: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator column that explodes each row into one row per label, with that label's columns."""
    return inline(_labelled_array(label_col, columns_by_label))


def aggregate_by_label(
    df: DataFrame,
    label_col: str,
    aggs: Mapping[str, Mapping[str, Column]],
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute one row of aggregates per label and group in a single pass.

    Without ``per``, every label appears even if ``df`` is empty.
    """
    return (
        df.groupBy(*per)
        .agg(_labelled_array(label_col, aggs).alias("totals"))
        .select(*per, inline("totals"))
    )


def first_n_rows(df: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Return the first ``count`` rows in ascending order of ``keys``, with a 1-based ``position`` column."""
    sorted_rows = sort_array(collect_list(struct(*keys, struct("*").alias("row"))))
    numbered = (
        df.orderBy(*keys)
        .limit(count)
        .agg(sorted_rows.alias("rows"))
        .select(posexplode("rows.row"))
    )
    return numbered.select((col("pos").cast("bigint") + 1).alias("position"), "col.*")


def _labelled_array(
    label_col: str, columns_by_label: Mapping[str, Mapping[str, Column]]
) -> Column:
    return array(
        *(
            struct(
                lit(label).alias(label_col),
                *(value.alias(name) for name, value in columns.items()),
            )
            for label, columns in columns_by_label.items()
        )
    )
