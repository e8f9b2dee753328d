import pytest

import corpus_pipeline
from orderflow.llm import frames
from orderflow.llm.frames import n_rows, salted_join, store
from orderflow.llm.shards import read_shards
from tests.llm.corpus import documents, apply_random_edits, random_text
from tests.support import row_multiset


def write_source_folder(spark, tmp_path, rows) -> str:
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = documents(spark, [(1, random_text("item", 20))]).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(i, random_text(i, 150), "aa", f"source {i % 3}") for i in range(40)]
    clean_rows += [
        (None, random_text("no id", 150), None, None),
        (40, random_text("long", 30_000), "aa", "source 0"),
    ]
    non_alpha_rows = [(50, None, "aa"), (51, "", "aa"), (52, "1 2 3", "aa")]
    duplicate_rows = [
        (60, clean_rows[0][1], "aa"),
        (61, apply_random_edits(clean_rows[1][1], 1, 2), "aa"),
        clean_rows[2],
    ]
    contaminated_rows = [
        (70, f"{random_text('before', 99)} {random_text('item', 20)}", "aa")
    ]
    folder = write_source_folder(
        spark,
        tmp_path,
        clean_rows + non_alpha_rows + duplicate_rows + contaminated_rows,
    )

    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], folder), name))
    (
        input_df,
        identified_df,
        deduplicated_df,
        decontaminated_df,
        mixed_df,
        sequences_df,
    ) = results
    assert row_multiset(identified_df) == row_multiset(
        documents(spark, clean_rows + duplicate_rows + contaminated_rows)
    )
    assert row_multiset(deduplicated_df) == row_multiset(
        documents(spark, clean_rows + contaminated_rows)
    )
    assert row_multiset(decontaminated_df) == row_multiset(documents(spark, clean_rows))
    assert (
        mixed_df.columns == input_df.columns
        and row_multiset(mixed_df).keys() < row_multiset(decontaminated_df).keys()
    )
    assert {
        (doc_id,) for row in sequences_df.collect() for doc_id in row.doc_ids
    } == row_multiset(mixed_df, "doc_id").keys()


def test_fully_filtered_corpus_produces_no_shards(spark, tmp_path):
    corpus_pipeline.main(
        [
            "--source",
            write_source_folder(spark, tmp_path, [(1, None)]),
            "--output",
            f"{tmp_path}/shards",
        ]
    )
    assert read_shards(spark, f"{tmp_path}/shards").collect() == []


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_preserves_join_results(spark, monkeypatch, how):
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 10)
    skewed_df = spark.range(300).selectExpr(
        "id", "CASE WHEN id < 100 THEN NULL WHEN id < 200 THEN 1 ELSE id END AS name"
    )
    joined_df = salted_join(
        skewed_df,
        skewed_df.groupBy("name").agg(n_rows()).filter("NOT name <=> 299"),
        ["name"],
        ["id"],
        how,
    )
    expected = [(i, 100 if i < 200 else 1) for i in range(299)] + [(299, None)] * (
        how == "left"
    )
    assert row_multiset(joined_df, "id", "n_rows") == row_multiset(expected)
