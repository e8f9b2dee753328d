"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    from_json,
    inline,
    lit,
    nullif,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from orderflow.operators.relational import lookup_join
from orderflow.session import default_settings, materialize

DOCUMENT_KEY = "struct<id: bigint, version: bigint>"

# Replaces null ids so that they sort last.
NULL_ID_SENTINEL = 2**63 - 1

ROWS_PER_SALT = 10_000
MAX_SALTED_KEYS = 100_000

# Settings for a step's final write: its shuffle files are no longer needed, and the output is mostly text.
# Arrow batches are kept small because each task holds several off-heap copies of a batch.
STEP_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key(id_column: str = "doc_id") -> Column:
    """Build a composite key of ``id`` and text hash to identify and order documents, even with duplicate or null ids."""
    doc_id = coalesce(col(id_column).cast("bigint"), lit(NULL_ID_SENTINEL))
    return struct(doc_id.alias("id"), xxhash64(text_or_empty()).alias("version")).cast(
        DOCUMENT_KEY
    )


def extract_document_id(key: str) -> Column:
    """Extract the original id from a :func:`document_key`."""
    return nullif(col(key)["id"], lit(NULL_ID_SENTINEL))


def to_keyed_bytes(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the document key as ``doc``, and ``text`` as UTF-8 bytes."""
    return docs.select(
        document_key(id_column).alias("doc"),
        text_or_empty().cast("binary").alias("text"),
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the document key as ``doc`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key().alias("doc"), struct("*").alias("row"))


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a step's result in the shared folder so that it survives executor loss."""
    with default_settings(rows.sparkSession, STEP_SETTINGS):
        return materialize(rows, purpose)


def collection_literal(value: object, data_type: str) -> Column:
    """Encode a list or mapping of any size as a single literal."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], fields: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        inline(collection_literal(rows, f"array<struct<{fields}>>"))
    )


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``groups`` with null-safe equality, salting skewed keys.

    ``groups`` must have one row per key, with that key's row count in ``n_rows``. Skewed keys are
    distributed across tasks by the hash of ``salt_columns``. To bound the broadcast size, a key is
    only salted if it accounts for more than 1 / :data:`MAX_SALTED_KEYS` of all rows.
    """
    groups = store(groups, "groups")
    total_rows, max_group_size = groups.agg(F.sum("n_rows"), F.max("n_rows")).first()
    rows_per_salt = max(ROWS_PER_SALT, (total_rows or 0) // MAX_SALTED_KEYS)
    if (max_group_size or 0) <= rows_per_salt:
        return lookup_join(rows, groups, join_keys, how, nulls_match=True)

    skewed_groups = groups.filter(col("n_rows") > rows_per_salt).groupBy(
        xxhash64(*join_keys).alias("_large")
    )
    salt_counts = broadcast(
        skewed_groups.agg(ceil(F.max("n_rows") / rows_per_salt).alias("_salts"))
    )
    n_salts = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(
            salt_counts, xxhash64(*join_keys) == col("_large"), "left"
        ).select(*df.columns, salt.alias("_salt"))

    rows = with_salt(rows, pmod(xxhash64(*salt_columns), n_salts))
    groups = with_salt(groups, explode(sequence(lit(0), n_salts - 1)))
    return lookup_join(rows, groups, [*join_keys, "_salt"], how, nulls_match=True).drop(
        "_salt"
    )


def n_rows() -> Column:
    """Count the rows in a group, aliased to ``n_rows`` as :func:`salted_join` expects."""
    return count("*").alias("n_rows")
