"""Checks that apply to any table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    length,
    lit,
)

from orderflow.operators.relational import (
    aggregate_by_label,
    lookup_join,
    union_with_labels,
)
from orderflow.session import materialize


def for_each_table(
    tables: Mapping[str, DataFrame], check: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a check on each table and union the results, labelled by ``table_name``."""
    return union_with_labels(
        {name: check(table) for name, table in tables.items()}, "table_name"
    )


def row_count(table: DataFrame) -> DataFrame:
    """Return the table's row count as a single-row DataFrame."""
    return table.agg(count("*").alias("row_count"))


def column_stats(table: DataFrame) -> DataFrame:
    """Return row, null and character counts per column, to detect trimmed values or data loss in a copy."""

    def count_chars(name: str, dtype: str) -> Column:
        return (
            coalesce(F.sum(length(name)), lit(0))
            if dtype == "string"
            else lit(None).cast("bigint")
        )

    stats = {
        name: {
            "row_count": count("*"),
            "null_count": count_if(col(name).isNull()),
            "char_count": count_chars(name, dtype),
        }
        for name, dtype in table.dtypes
    }
    return aggregate_by_label(table, "column_name", stats)


def find_duplicate_keys(
    table: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ("ingested_at",)
) -> DataFrame:
    """Return duplicate keys. A ``version_count`` of 1 means exact duplicates; more means conflicting rows."""
    return (
        table.groupBy(*table.drop(*ignore).columns)
        .agg(count("*").alias("copies"))
        .groupBy(*keys)
        .agg(F.sum("copies").alias("row_count"), count("*").alias("version_count"))
        .filter(col("row_count") > 1)
        .select(concat_ws("#", *keys).alias("key_value"), "row_count", "version_count")
    )


def full_row_duplicates(table: DataFrame) -> DataFrame:
    """Return rows that are duplicated across all columns, with their number of copies."""
    return (
        table.groupBy(*table.columns)
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )


def find_orphans(table: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows whose ``key`` is null or absent from ``parent``.

    Only distinct keys are compared. If few are missing, their rows are then looked up without a shuffle.
    """
    # Avoid an anti join: Spark would push it below the distinct, sending all rows of a hot key to one task.
    keys = table.select(key, lit(False).alias("is_listed")).union(
        parent.select(key, col(key).isNotNull())
    )
    missing_keys = (
        keys.groupBy(key)
        .agg(bool_or("is_listed").alias("is_listed"))
        .filter("NOT is_listed")
    )
    return lookup_join(
        table,
        materialize(missing_keys, "missing-keys"),
        key,
        "left_semi",
        nulls_match=True,
    ).distinct()
