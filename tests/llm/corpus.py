"""Synthetic text generators and brute-force reference implementations for testing the operators."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "doc",
    "row",
    "key",
    "size",
    "rate",
    "copy",
    "n_rows",
    "group",
    "count",
    "_salt",
    "score",
    "kept",
    "a.b",
)


def random_text(seed: object, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    """Delete random words from ``text`` or replace them with a stop word or a new word."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["", "the", random_text(rng.random(), 1)]
        )
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and optional ``lang`` and ``source``, plus ``CLASHING_COLUMNS``."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table))


def sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sql_rows(data_dir: str, table: str, query: str) -> list[tuple]:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(query).fetchall()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def word_shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_near_duplicates(
    rows: list[tuple], width: int, min_percent: int
) -> list[tuple]:
    lowercased = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "") for _, text in rows
    )
    sets = [
        word_shingles(re.findall("[^\x20\x09-\x0d]+", text), width)
        for text in lowercased
    ]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    groups = [{i} for i in range(len(rows))]
    for a, b in {
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    }:
        if groups[a] is not groups[b] and 100 * len(
            sets[a] & sets[b]
        ) >= min_percent * len(sets[a] | sets[b]):
            merged = groups[a] | groups[b]
            for i in merged:
                groups[i] = merged
    min_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, sets, min_ids)
    ]


def reference_substring_dedup(
    rows: list[tuple], length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and the remaining bytes for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
    return results
