"""Queries that apply the corpus operators to whole tables, given a Spark session and a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit, sha2, size

from orderflow.llm.decontamination import detect_contamination
from orderflow.llm.exact_dedup import find_exact_duplicates
from orderflow.llm.language import train_profiles, predict_language
from orderflow.llm.mixing import replicate
from orderflow.llm.near_dedup import find_near_duplicates
from orderflow.llm.repeats import remove_repeats
from orderflow.llm.shards import read_shards, write_shards
from orderflow.llm.urls import ALLOW, BLOCK, Rule, content_label, classify_urls
from orderflow.llm.vocabulary import Vocabulary
from orderflow.session import scratch_folder

CRAWL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the crawl rules, falling back to the content of pages with the same path template."""
    pages = read_table(spark, folder, "pages")
    return classify_urls(
        pages.select("page_id", "url", content_label(col("html")).alias("is_good")),
        CRAWL_RULES,
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", "source", "n_chars"
    )
    return replicate(docs).select("row.*", "rate", "copy", "position")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the first one with the same text after whitespace normalization."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards to the shared scratch folder and read the sequences in training order."""
    shard_path = scratch_folder(spark, "token-shards")
    write_shards(read_table(spark, folder, "documents"), shard_path, Vocabulary.load())
    return read_shards(spark, shard_path)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier passages of 100+ bytes, and hash the remaining text."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_repeats(read_table(spark, folder, "documents"), length=100).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    return detect_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using an 85% Jaccard threshold on three-word shingles."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), width=3, min_percent=85
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    prediction = predict_language(train_profiles(docs.filter(~is_held_out)))
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions.select("doc_id", "held_out", "prediction.*")
