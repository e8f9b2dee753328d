import re

import pytest

from orderflow.llm import decontamination, queries
from orderflow.llm.decontamination import (
    detect_contamination,
    drop_contaminated,
    signature_length,
)
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    random_text,
    sample_rows,
    word_shingles,
)
from tests.support import row_multiset


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def reference_contamination(rows, items):
    def extract_shingles(text, width=5):
        return word_shingles(re.findall(r"[^\W_]+", (text or "").lower()), width)

    item_shingles = [
        (item_id, extract_shingles(text))
        for item_id, text in set(items)
        if extract_shingles(text)
    ]
    widths = {len(shingle) for _, shingles in item_shingles for shingle in shingles}
    for doc_id, text in rows:
        doc_shingles = set().union(*(extract_shingles(text, width) for width in widths))
        overlaps = (
            (len(shingles & doc_shingles) / len(shingles), item_id)
            for item_id, shingles in item_shingles
        )
        matches = [
            (-overlap, item_id) for overlap, item_id in overlaps if overlap >= 0.5
        ]
        overlap, item_id = min(matches, default=(0.0, None))
        yield doc_id, bool(matches), len(matches), item_id, abs(overlap)


def test_sample_matches_brute_force(spark, sample_folder):
    docs = sample_rows(sample_folder, "documents", "doc_id", "text")
    items = sample_rows(sample_folder, "benchmark", "item_id", "text")
    expected = list(reference_contamination(docs, items))
    assert row_multiset(queries.benchmark_leaks(spark, sample_folder)) == row_multiset(
        expected
    )
    assert any(row[1] for row in expected)


@pytest.mark.parametrize(
    "filter_words", [1 << 22, 1], ids=["roomy filter", "full filter"]
)
def test_partial_fragmented_and_edge_case_leaks_match_brute_force(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    items = [(size, random_text(size, size)) for size in (3, 5, 6, 14, 20, 37, 70, 600)]
    items += [
        items[3],
        (15, items[3][1]),
        (1, None),
        (2, "?!"),
        (None, "Éa éb éc éd ée"),
    ]
    texts = [
        None,
        "",
        "?!",
        "«ÉA» ÉB—éc, éd\nÉE!",
        " ".join(text or "" for _, text in items[:8]),
        items[0][1],
    ]
    for size, text in items[:8]:
        words, half = text.split(), size // 2
        texts += [
            f"{random_text(1, 30)} {' '.join(words[:count])} {random_text(2, 30)}"
            for count in range(half, half + 5)
        ]
        texts += [
            f"{' '.join(words[half:])} {random_text(3, 20_000)} {text[: len(text) // 2]}",
            apply_random_edits(text, 1, size // 10),
        ]
    rows = [*enumerate(texts), (4, texts[4]), (4, "clean"), (None, texts[4])]
    assert row_multiset(
        detect_contamination(documents(spark, rows), benchmark(spark, items))
    ) == row_multiset(reference_contamination(rows, items))


def test_detects_items_shorter_than_shingle_width(spark):
    items = [
        (size, random_text(f"item {size}", size, "qrstuvwxyz"))
        for size in (1, 2, 3, 4, 9)
    ]
    contaminated_rows = [
        (size, f"{random_text(1, 30)} {text.upper()}, {random_text(2, 30)}")
        for size, text in items
    ]
    item_words = items[3][1].split()
    clean_rows = [
        (20, " ".join(item_words[:3])),
        (21, " ".join(reversed(item_words))),
        (22, " and ".join(item_words)),
    ]
    docs_df = documents(
        spark,
        [*contaminated_rows, *clean_rows, (30, " ".join(text for _, text in items))],
    )
    expected = [(size, True, 1, size, 1.0) for size, _ in items] + [
        (30, True, 5, 1, 1.0)
    ]
    expected += [(doc_id, False, 0, None, 0.0) for doc_id, _ in clean_rows]
    assert row_multiset(
        detect_contamination(docs_df, benchmark(spark, items))
    ) == row_multiset(expected)
    assert row_multiset(
        drop_contaminated(docs_df, benchmark(spark, items)), "doc_id", "text"
    ) == row_multiset(clean_rows)


def test_signature_length_grows_with_partition_up_to_cap():
    assert [signature_length(partition, 50) for partition in (0, 3, 5, 6, 20)] == [
        1,
        5,
        17,
        30,
        30,
    ]
    assert signature_length(20, 100) == 1


def test_preserves_clean_rows_and_handles_empty_inputs(spark):
    docs_df = documents(
        spark,
        [
            (1, random_text(1, 50)),
            (2, random_text(2, 50)),
            (2, random_text(2, 50)),
            (3, None),
        ],
    )
    items_df = benchmark(spark, [(1, random_text(1, 20))])
    assert row_multiset(drop_contaminated(docs_df, items_df)) == row_multiset(
        docs_df.filter("doc_id > 1")
    )
    assert row_multiset(
        drop_contaminated(docs_df, benchmark(spark, []))
    ) == row_multiset(docs_df)
    assert detect_contamination(documents(spark, []), items_df).collect() == []
