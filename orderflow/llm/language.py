"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, "Language Geometry").

Each letter maps to a fixed random bipolar vector. A trigram vector *binds* its letter vectors by
rotating each by its position and multiplying them elementwise. A profile *bundles* trigram vectors
by summing them, weighted by the square root of their counts so that repeated lines cannot dominate.
Each document is assigned the language whose profile has the highest cosine similarity to its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    pmod,
    zip_with,
)

from orderflow.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    split_batches,
    iter_text_slices,
)
from orderflow.llm.frames import text_or_empty

UNDETERMINED = "und"
DIMENSIONS = 2048

# Caps the prototype matrix sent to each task at 16 MB.
MAX_LANGUAGES = 1024

# The cosine similarity of unrelated profiles has mean 0 and standard deviation DIMENSIONS ** -0.5.
CHANCE_SCORE = 3 * DIMENSIONS**-0.5

_LETTER_BITS = 21
_GRAMS_PER_STEP = 512
_PARTS_PER_PROFILE = 32


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained ``languages`` in ascending order, each with a unit-norm row in ``prototypes``."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def train_profiles(docs: DataFrame) -> LanguageProfiles:
    """Train one profile per ``lang`` value from the full ``text`` of its rows.

    Rows with a null ``lang`` or no letters are ignored, and rows are not deduplicated.
    Empty input returns profiles with no languages.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), _valid_utf8_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_trigrams, "lang string, gram bigint, count bigint"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    shards = counts.withColumn(
        "part", pmod(F.hash("gram"), lit(_PARTS_PER_PROFILE))
    ).groupBy("lang", "part")
    partial_profiles = shards.applyInArrow(
        _build_partial_profile, "lang string, vector array<double>"
    )

    zero_vector = array_repeat(lit(0.0), DIMENSIONS)
    vector_sum = aggregate(
        collect_list("vector"),
        zero_vector,
        lambda acc, x: zip_with(acc, x, lambda a, b: a + b),
    )
    profile_rows = (
        partial_profiles.groupBy("lang")
        .agg(vector_sum.alias("vector"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    vectors = np.array([row.vector for row in profile_rows]).reshape(-1, DIMENSIONS)
    return LanguageProfiles(
        tuple(row.lang for row in profile_rows), _normalize_rows(vectors)
    )


def predict_language(profiles: LanguageProfiles) -> Column:
    """Predict the language of the full ``text`` as a struct of ``lang_pred`` and a cosine ``score`` from 0 to 1.

    Returns ``und`` with score 0 if the text is null or has no letters, or if ``profiles`` has no
    languages. Ties go to the language that sorts first. No other column is read.
    """
    labels = np.array([*profiles.languages, UNDETERMINED], object)
    prototypes = profiles.prototypes

    @arrow_udf("lang_pred string, score double")
    def closest_language(texts: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        for row_slice in (
            iter_text_slices(texts, max_bytes=1 << 19, max_rows=128)
            if len(prototypes)
            else ()
        ):
            vectors = _build_document_profiles(texts[row_slice].to_pylist())
            similarities = (_normalize_rows(vectors) @ prototypes.T).round(9)
            label_indices[row_slice] = np.where(
                vectors.any(axis=1), similarities.argmax(axis=1), -1
            )
            scores[row_slice] = similarities.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels[label_indices], pa.string()), scores],
            ["lang_pred", "score"],
        )

    return closest_language(_valid_utf8_text())


def drop_unidentified(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = CHANCE_SCORE
) -> DataFrame:
    """Drop rows whose language is undetermined or scores below ``min_score``, preserving all columns."""
    prediction = predict_language(profiles)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def trigram_bits(trigrams: np.ndarray) -> np.ndarray:
    """Return one bit vector per trigram, encoding +1 as 0 and -1 as 1 so that XOR acts as multiplication."""
    lanes = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    packed_vectors = np.zeros((len(trigrams), len(lanes)), np.uint64)
    for position in range(3):
        letters = (
            trigrams >> position * _LETTER_BITS & (1 << _LETTER_BITS) - 1
        ).astype(np.uint64)
        letter_vectors = mix64(
            (letters[:, None] * len(lanes) + lanes + 1) * GOLDEN_GAMMA
        )
        packed_vectors ^= np.roll(letter_vectors, position, axis=1)
    return np.unpackbits(packed_vectors.view(np.uint8), axis=1)


def extract_trigrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram centred on each letter, packed into an integer, and the trigram count per text.

    Letters are lowercased, and all other characters map to the same separator.
    """
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    lowercase_table = np.bincount(code_points)
    alphabet = np.flatnonzero(lowercase_table)
    lowercase_table[alphabet] = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, alphabet.tolist())
    ]
    letters = lowercase_table[code_points]

    trigrams = letters[:-2] << _LETTER_BITS
    trigrams |= letters[1:-1]
    trigrams <<= _LETTER_BITS
    trigrams |= letters[2:]
    letter_indices = np.flatnonzero(letters[1:-1] != 0)
    return trigrams[letter_indices], np.diff(
        np.searchsorted(
            letter_indices, sizes_to_offsets(len(text) + 1 for text in texts)
        )
    )


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _build_document_profiles(texts: Sequence[str]) -> np.ndarray:
    trigrams, sizes = extract_trigrams(texts)
    encoded = pc.dictionary_encode(trigrams)
    vocabulary = encoded.dictionary.to_numpy()
    flat_indices = (
        np.repeat(np.arange(len(texts)) * len(vocabulary), sizes)
        + encoded.indices.to_numpy()
    )
    counts = np.zeros((len(texts), len(vocabulary)), np.float32)
    np.add.at(counts.reshape(-1), flat_indices, np.float32(1))
    return _sum_trigram_vectors(vocabulary, counts)


def _sum_trigram_vectors(trigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute one profile per row of ``counts``. Weights are integers, so summation order does not matter."""
    negative_weights = np.zeros((len(counts), DIMENSIONS))
    total_weights = np.zeros((len(counts), 1))
    for start in range(0, len(trigrams), _GRAMS_PER_STEP):
        chunk = slice(start, start + _GRAMS_PER_STEP)
        weights = np.rint(8 * np.sqrt(counts[:, chunk]))
        negative_weights += weights @ trigram_bits(trigrams[chunk]).astype(
            weights.dtype
        )
        total_weights += weights.sum(axis=1, keepdims=True)
    return total_weights - 2 * negative_weights


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for chunk in split_batches(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                trigrams, counts = pc.value_counts(
                    extract_trigrams(chunk["text"].to_pylist())[0]
                ).flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(trigrams)),
                        "gram": trigrams,
                        "count": counts,
                    }
                )


def _build_partial_profile(counts: pa.Table) -> pa.Table:
    vectors = _sum_trigram_vectors(
        counts["gram"].to_numpy(), counts["count"].to_numpy()[None, :]
    )
    return pa.table({"lang": counts["lang"][:1], "vector": list(vectors)})
