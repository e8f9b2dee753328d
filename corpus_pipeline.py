"""Corpus pipeline that converts raw documents into token shards in training order.

Each stage takes the session, the output of the previous stage, and the source directory.
All stages except the last preserve the input columns. Each operator documents how it handles nulls,
empty texts and duplicate rows; empty input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderflow.llm.decontamination import drop_contaminated
from orderflow.llm.frames import store
from orderflow.llm.language import drop_unidentified, train_profiles
from orderflow.llm.mixing import mix_sources
from orderflow.llm.near_dedup import drop_near_duplicates
from orderflow.llm.queries import read_table
from orderflow.llm.shards import read_manifest, read_shards, write_shards
from orderflow.llm.vocabulary import Vocabulary
from orderflow.session import build_session, scratch_folder


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in ``docs``."""
    return drop_unidentified(docs, train_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (at least 80% overlap in five-word shingles), keeping the first of each cluster."""
    return drop_near_duplicates(docs, width=5, min_percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(docs)


def write_token_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the shards to ``output`` or a scratch directory, and return their sequences in training order."""
    output_path = output or scratch_folder(spark, "token-shards")
    write_shards(docs, output_path, Vocabulary.load())
    return read_shards(spark, output_path)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_shards", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *selection_stages, (write_name, write_stage) = STAGES
    for name, stage in [
        *selection_stages,
        (write_name, partial(write_stage, output=output) if output else write_stage),
    ]:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Convert the documents in a source directory into token shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--source",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    options = parser.parse_args(arguments)
    spark = build_session()
    run(spark, options.source, options.output)
    print(read_manifest(spark, options.output))


if __name__ == "__main__":
    main()
