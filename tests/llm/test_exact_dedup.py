import hashlib

from orderflow.llm import queries
from orderflow.llm.exact_dedup import TextIndex, find_exact_duplicates, grow_directory
from orderflow.llm.statements import EXACT_DUPLICATE_GROUPS
from tests.llm.corpus import documents, random_text, uses_python_udf, sql_rows
from tests.support import row_multiset, by_key


def test_sample_matches_reference_sql_without_python_udfs(spark, sample_folder):
    groups_df = queries.exact_duplicate_groups(spark, sample_folder)
    assert row_multiset(groups_df) == row_multiset(
        sql_rows(sample_folder, "documents", EXACT_DUPLICATE_GROUPS)
    )
    assert not uses_python_udf(groups_df)


def test_hash_directory_doubles_only_when_bucket_exceeds_capacity():
    assert grow_directory([1] * 8, capacity=8) == [0]
    assert grow_directory([1, 1, 1, 1, 0, 1, 9, 4], capacity=4) == [
        0,
        0,
        0,
        0,
        1,
        1,
        2,
        3,
    ]


def test_groups_edge_case_rows(spark):
    long_text = random_text("long", 100_000)
    rows = [
        (5, None),
        (4, ""),
        (3, " \t\r\n"),
        (2, " "),
        (9, "a\x0b\x0cb"),
        (9, "a b"),
        (None, "a  b"),
        (8, " a b"),
    ]
    rows += [(7, "A b"), (6, "a\N{NO-BREAK SPACE}b"), (None, "alone")]
    rows += [(10, long_text), (11, long_text + "."), (12, long_text)]
    groups_df = find_exact_duplicates(documents(spark, rows))
    expected = [
        (5, 4, 2, False),
        (4, 4, 2, True),
        (3, 2, 2, False),
        (2, 2, 2, True),
        (9, 9, 3, True),
        (9, 9, 3, False),
    ]
    expected += [(None, 9, 3, False), (10, 10, 2, True), (12, 10, 2, False)]
    expected += [(doc_id, doc_id, 1, True) for doc_id in (8, 7, 6, 11, None)]
    assert row_multiset(groups_df.drop("text_sha256")) == row_multiset(expected)
    assert row_multiset(groups_df.filter("doc_id = 3"), "text_sha256") == row_multiset(
        [(hashlib.sha256(b" ").hexdigest(),)]
    )


def test_hash_collisions_and_overflow_pages_do_not_affect_results(spark, tmp_path):
    rows = [
        (doc_id, "common" if doc_id % 3 == 0 else f"text {doc_id % 100}")
        for doc_id in range(600)
    ]
    index = TextIndex.build(
        documents(spark, rows), str(tmp_path / "index"), bucket_bytes=4000, key_bits=5
    )
    min_ids = {text: doc_id for doc_id, text in reversed(rows)}
    group_sizes = row_multiset((text,) for _, text in rows)
    expected = [
        (doc_id, min_ids[text], group_sizes[(text,)], doc_id == min_ids[text])
        for doc_id, text in rows
    ]
    assert row_multiset(index.decisions().drop("text_sha256")) == row_multiset(expected)

    layout = index.layout()
    entries_df = spark.read.parquet(f"{index.location}/pages")
    assert len(layout["directory"]) >= 8 and layout["overflow"][0]["n_pages"] >= 4
    assert max(row_multiset(entries_df, "owner").values()) < 100 and max(
        row_multiset(entries_df, "link")
    ) > (1,)

    probes_df = documents(spark, [(1, "common"), (2, "text\n7"), (3, "unseen")])
    assert by_key(
        TextIndex(spark, index.location).find(probes_df), "doc_id", "keep_id"
    ) == {1: 0, 2: 7, 3: None}


def test_lookup_scans_only_matching_bucket(spark, tmp_path, capsys):
    docs_df = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(200)])
    index = TextIndex.build(docs_df, str(tmp_path / "index"), bucket_bytes=4000)
    matches_df = index.find(documents(spark, [(1, "text 7")]))
    matches_df.explain("formatted")
    assert "EqualTo(owner," in capsys.readouterr().out
    assert row_multiset(matches_df) == row_multiset([(1, 7)])
    assert index.find(documents(spark, [])).collect() == []


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
