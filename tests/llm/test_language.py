import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from orderflow.llm import queries
from orderflow.llm.language import (
    DIMENSIONS,
    drop_unidentified,
    train_profiles,
    predict_language,
    trigram_bits,
    extract_trigrams,
)
from tests.llm.corpus import documents, random_text, sample_rows
from tests.support import row_multiset, by_key

# Synthetic languages that differ only in their alphabets.
LETTERS = {"aa": "abcdef", "bb": "defghé", "cc": "абвгде"}


def reference_profile(text):
    words = re.findall(r"[^\W\d_]+", text.lower())
    counts = Counter(f" {word} "[i : i + 3] for word in words for i in range(len(word)))
    profile = np.zeros(DIMENSIONS)
    for trigram, count in counts.items():
        first, second, third = (ord(char) if char != " " else 0 for char in trigram)
        signs = (
            1 - 2.0 * trigram_bits(np.array([first << 42 | second << 21 | third]))[0]
        )
        profile += round(8 * math.sqrt(count)) * signs
    return profile / np.linalg.norm(profile)


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (1, random_text(seed, 200, LETTERS[lang]), lang)
        for lang in LETTERS
        for seed in range(3)
    ]
    rows += [(2, random_text(9, 99, "xyz"), None), (3, None, "aa"), (None, "123", "dd")]
    return train_profiles(documents(spark, rows))


def predictions(spark, profiles, texts):
    predicted_df = documents(spark, enumerate(texts)).select(
        "doc_id", predict_language(profiles).alias("prediction")
    )
    return [tuple(row.prediction) for row in sorted(predicted_df.collect())]


def test_held_out_accuracy_on_sample(spark, sample_folder):
    predicted = by_key(
        queries.predicted_languages(spark, sample_folder),
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
    )
    labels = dict(sample_rows(sample_folder, "documents", "doc_id", "lang"))
    assert {doc_id: row[0] for doc_id, row in predicted.items()} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, (held_out, lang, _) in predicted.items()
                if held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= score <= 1 for *_, score in predicted.values())


def test_reordered_trigrams_have_uncorrelated_vectors():
    forward_bits, reversed_bits = trigram_bits(extract_trigrams(["abc cba"])[0][[1, 4]])
    assert (forward_bits == reversed_bits).mean() == pytest.approx(0.5, abs=0.05)


def test_scores_match_reference_implementation(spark, profiles):
    text = f"Fade, DEAD bee! {random_text('new', 30, LETTERS['aa'])}"
    prototype = reference_profile(
        " ".join(random_text(seed, 200, LETTERS["aa"]) for seed in range(3))
    )
    assert profiles.languages == ("aa", "bb", "cc")
    assert predictions(spark, profiles, [text]) == [
        ("aa", pytest.approx(reference_profile(text) @ prototype))
    ]


def test_non_alphabetic_text_returns_und_and_long_text_is_not_truncated(
    spark, profiles
):
    mixed_text = "abc " * 5000 + random_text(1, 120_000, LETTERS["cc"]).upper()
    *non_alphabetic_preds, mixed_pred = predictions(
        spark, profiles, [None, "", "12 + 3 = ½ _", mixed_text]
    )
    assert non_alphabetic_preds == [("und", 0.0)] * 3 and mixed_pred[0] == "cc"


def test_ties_break_alphabetically_and_empty_model_returns_und(spark):
    identical_profiles = train_profiles(
        documents(spark, [(1, "same words", "zz"), (1, "same words", "yy")])
    )
    assert predictions(spark, identical_profiles, ["same words"]) == [("yy", 1.0)]
    assert predictions(spark, train_profiles(documents(spark, [])), ["words"]) == [
        ("und", 0.0)
    ]


def test_drops_unknown_scripts_and_non_alphabetic_rows(spark, profiles):
    known_rows = [(1, random_text(5, 40, LETTERS["bb"]))] * 2
    docs_df = documents(
        spark, [*known_rows, (2, random_text(5, 400, "αβγδεζ")), (3, "42"), (4, None)]
    )
    assert row_multiset(drop_unidentified(docs_df, profiles)) == row_multiset(
        documents(spark, known_rows)
    )
