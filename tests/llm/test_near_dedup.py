import numpy as np
import pytest

from orderflow.llm import clusters, frames, near_dedup, queries
from orderflow.llm.arrays import mix64
from orderflow.llm.near_dedup import (
    drop_near_duplicates,
    compute_similarity_sketches,
    find_near_duplicates,
)
from orderflow.llm.shingles import exact_shingles, shingle_sets
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    reference_near_duplicates,
    random_text,
    sample_rows,
)
from tests.support import row_multiset, stop


def test_hashed_shingles_preserve_set_sizes_and_overlaps():
    texts = [
        b"",
        b" \t",
        b"a",
        b"a\0",
        b"a b",
        b"b a",
        b"a b c",
        b"a\nb  c a b c",
        b"x" * 8,
        b"x" * 16,
        b"x" * 17,
    ]
    texts += [
        b"12345678abcdefgh",
        b"abcdefgh12345678",
        random_text(1, 500).encode(),
        apply_random_edits(random_text(1, 500), 1, 9).encode(),
    ]
    hashes, sizes = shingle_sets(texts, 3)
    hashed_sets = [set(part) for part in np.split(hashes, np.cumsum(sizes)[:-1])]
    exact_sets = [exact_shingles(text, 3) for text in texts]
    assert sizes.tolist() == [len(shingles) for shingles in exact_sets]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in exact_sets for b in exact_sets
    ]


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    elements = mix64(np.arange(1, 200 * size + 1, dtype=np.uint64)).reshape(
        100, 2 * size
    )
    left_sketches, right_sketches = (
        compute_similarity_sketches(
            elements[:, start : start + size].ravel(), np.full(100, size), 120
        )
        for start in (0, size // 3)
    )
    jaccard_estimates = (left_sketches == right_sketches).mean(axis=1)
    assert left_sketches.max() < 240 << 32
    assert jaccard_estimates.mean() == pytest.approx(0.5, abs=0.02)
    assert abs(jaccard_estimates - 0.5).max() < 0.17


def test_sample_matches_brute_force(spark, sample_folder):
    expected = reference_near_duplicates(
        sample_rows(sample_folder, "documents", "doc_id", "text"), 3, 85
    )
    assert row_multiset(
        queries.near_duplicate_groups(spark, sample_folder)
    ) == row_multiset(expected)
    assert not all(is_kept for *_, is_kept in expected)


def test_dense_clusters_transitive_chains_and_edge_cases_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 50)
    base_text = random_text("base", 120)
    long_text = random_text("long", 60_000)
    words = random_text("chain", 400).split()
    texts = [apply_random_edits(base_text, seed, 1 + seed % 5) for seed in range(300)]
    texts += [apply_random_edits(texts[i], "again", 1) for i in range(4, 300, 5)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        long_text,
        apply_random_edits(long_text, 1, 500),
        long_text[: len(long_text) // 2] + random_text("other end", 30_000),
    ]
    texts += [None, "", " \n", None, "One", "oNE\t", "one two", "É", "é", "a b", "a b"]
    # Sharing 17 of 20 shingles exactly meets the 85% Jaccard threshold; 16 of 19 falls just below it.
    texts += [
        random_text("at", 22),
        random_text("at", 19),
        random_text("under", 21),
        random_text("under", 18),
    ]
    rows = [
        *enumerate(texts, -5),
        (7, texts[12]),
        (7, "one two"),
        (None, "one"),
        (None, "alone"),
    ]
    assert row_multiset(
        find_near_duplicates(documents(spark, rows), 3, 85)
    ) == row_multiset(reference_near_duplicates(rows, 3, 85))


def test_comparisons_per_document_are_bounded_for_large_groups_and_shared_passages(
    spark, monkeypatch
):
    pair_counts = []
    original_verified = near_dedup._verified

    def count_and_verify(pairs_df, **kwargs):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, **kwargs)

    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    base_text = random_text("base", 300)
    passage = random_text("passage", 200)
    texts = [base_text] * 300 + [
        apply_random_edits(base_text, seed, 1) for seed in range(300)
    ]
    texts += [f"{passage} {random_text(seed, 70)}" for seed in range(600)]
    docs_df = documents(
        spark, [*enumerate(texts), (0, base_text), (2000, None), (2001, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert row_multiset(deduplicated_df, "doc_id") == row_multiset(
        (doc_id,) for doc_id in (0, *range(600, 1200), 2000, 2001)
    )
    assert (
        pair_counts[0] < near_dedup.band_count(80) * len(texts) and pair_counts[1] == 0
    )


def test_star_graph_is_merged_in_one_pass(spark, monkeypatch):
    monkeypatch.setattr(clusters, "relabelled", stop)
    components_df = clusters.find_connected_components(
        spark.range(1, 5000).selectExpr("id", "0L")
    )
    assert row_multiset(components_df, "component") == {(0,): 5000}


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
