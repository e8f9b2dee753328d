"""Word shingles: exact sets for verification and 64-bit hashes for candidate search.

Texts are byte strings, split into words on ASCII whitespace. A text with fewer words than the
shingle width produces a single shingle, and a text with no words produces none.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from orderflow.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    sliding_uint64,
    mix64,
    positions_in_runs,
)

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def exact_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of a text as tuples of words."""
    words = text.split()
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def shingle_hashes(texts: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, concatenated in input order, and the shingle count per text."""
    word_hashes, n_words = _hash_words(texts)
    # Zero-pad each text so that shingles never cross text boundaries.
    padded = np.zeros(len(word_hashes) + width * (len(texts) + 1), np.uint64)
    text_starts = sizes_to_offsets(n_words + width)[:-1]
    padded[np.repeat(text_starts, n_words) + positions_in_runs(n_words)] = word_hashes

    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift - width]
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    return (
        mix64(
            hashes[np.repeat(text_starts, n_shingles) + positions_in_runs(n_shingles)]
        ),
        n_shingles,
    )


def shingle_sets(texts: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`shingle_hashes`, but deduplicate each text's hashes and sort them in ascending order."""
    hashes, n_shingles = shingle_hashes(texts, width)
    offsets = sizes_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets[:-1][n_shingles > 0]] = True
    unique_indices = np.flatnonzero(is_first_occurrence)
    return hashes[unique_indices], np.diff(np.searchsorted(unique_indices, offsets))


def _hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    joined = b" ".join([b"", *texts, b""]).translate(_WHITESPACE_TO_SPACE)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    n_words = np.diff(
        np.searchsorted(starts, sizes_to_offsets(len(text) + 1 for text in texts))
    )

    # A word's hash is the sum of its 8-byte chunk hashes, each salted with its distance from the end of the word.
    n_chunks = (lengths + 7) >> 3
    offsets = positions_in_runs(n_chunks) << 3
    remaining = np.repeat(lengths, n_chunks) - offsets
    chunks = (
        sliding_uint64(joined)[np.repeat(starts, n_chunks) + offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    prefix_sums = np.cumsum(mix64(chunks + remaining.view(np.uint64) * GOLDEN_GAMMA))
    return np.diff(prefix_sums[np.cumsum(n_chunks) - 1], prepend=np.uint64(0)), n_words
