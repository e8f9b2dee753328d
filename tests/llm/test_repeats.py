import hashlib
import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderflow.llm import frames, queries
from orderflow.llm.repeats import remove_repeats
from orderflow.llm.suffixes import compute_lcp_array, build_suffix_array
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    reference_substring_dedup,
    random_text,
    sample_rows,
)
from tests.support import row_multiset, max_operator_metric


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 200, 255]), min_size=1, max_size=80),
    st.integers(1, 90),
)
def test_suffix_and_lcp_arrays_match_naive_sort(values, depth):
    text = np.array(values, np.uint8)
    suffix_array = build_suffix_array(text, depth)
    prefixes = [
        bytes(values[start : start + depth]).ljust(depth, b"\0")
        for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(values)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(text, suffix_array, depth).tolist() == expected_lcp


def test_substring_dedup_matches_brute_force_on_sample(spark, sample_folder):
    rows = sample_rows(sample_folder, "documents", "doc_id", "text")
    expected = []
    for doc_id, (spans, retained_bytes) in reference_substring_dedup(rows, 100).items():
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(retained_bytes) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert row_multiset(
        queries.repeated_passages(spark, sample_folder)
    ) == row_multiset(expected)


def test_substring_dedup_matches_brute_force_with_skew_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 100)
    passage = random_text("passage", 60)
    line = random_text("line", 9)
    long_text = random_text("long", 30_000)
    boundary_text = random_text("edge", 50)
    texts = [
        f"{random_text(i, 20)} {passage} {random_text(-i, 20)}" for i in range(1, 150)
    ]
    texts += [
        f"{random_text((i, 1), 12)} {line} {random_text((i % 140, 2), 12)}"
        for i in range(150)
    ]
    texts += [apply_random_edits(passage, i, 2) for i in range(40)]
    texts += [
        long_text,
        apply_random_edits(long_text, 1, 40),
        "a" * 5000,
        "a" * 100,
        "ab" * 51,
        "\0" * 101,
        "é" * 60,
        None,
        "",
    ]
    texts += [
        boundary_text,
        f"#{boundary_text[:99]}#",
        f"%{boundary_text[:100]}%",
        boundary_text[100:160],
        boundary_text[160:220],
        boundary_text[:100] + boundary_text[200:300],
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts, -3), (-3, texts[0]), (None, passage)]

    actual = remove_repeats(documents(spark, rows), block_bytes=8000).collect()
    assert len(actual) == len(rows)
    expected = reference_substring_dedup(rows, 100)
    for row in actual:
        assert (list(map(tuple, row.removed)), row.kept) == expected[row.doc_id]


def test_texts_with_same_doc_id_retain_shared_passage_once(spark):
    passage = random_text("passage", 40)
    actual = remove_repeats(
        documents(spark, [(1, f"#{passage}"), (1, f"%{passage}")])
    ).collect()
    assert sorted(len(row.kept) for row in actual) == [1, len(passage) + 1]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_avoids_shuffling_unique_texts_and_broadcasting_spans(spark):
    passage = random_text("passage", 40)
    texts = [passage, passage, *(random_text(i, 2000) for i in range(20))]
    result_df = remove_repeats(documents(spark, list(enumerate(texts))))
    assert 0 < max_operator_metric(result_df, "SortMergeJoin") < 3
    assert (
        max_operator_metric(result_df, "Exchange", "shuffleBytesWritten")
        < sum(map(len, texts)) / 10
    )
    assert row_multiset(
        result_df.filter("size(removed) > 0"), "doc_id", "kept"
    ) == row_multiset([(1, b"")])
