"""Suffix array construction for one block of text, using two-stage sorting (Itoh and Tanaka, 1999).

Suffix comparisons and common prefix lengths are limited to a given depth. The text is zero-padded at the end.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from orderflow.llm.arrays import sizes_to_offsets, positions_in_runs

_ROWS_PER_STEP = 4096


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of a non-empty byte array, sorted by each suffix's first ``depth`` bytes.

    Only S-type suffixes (smaller than their successor) are sorted directly. Each L-type suffix is a
    byte followed by a smaller suffix, so one scan over the first-byte buckets induces its position.
    """
    run_ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    run_lengths = np.diff(run_ends, prepend=-1)
    is_s_type_run = np.append(text[run_ends[:-1]] < text[run_ends[:-1] + 1], False)
    s_type = np.flatnonzero(np.repeat(is_s_type_run, run_lengths))
    s_type = s_type[
        np.argsort(
            _prefix_windows(text, depth)[s_type].view(f"S{depth}").ravel(),
            kind="stable",
        )
    ]
    s_type_offsets = sizes_to_offsets(np.bincount(text[s_type], minlength=256))

    run_length_at = np.zeros(len(text), np.int64)
    run_length_at[run_ends] = run_lengths
    induced = [[s_type[:0]] for _ in range(256)]
    induced[text[-1]].append(run_ends[-1:])
    buckets = []
    for byte in np.flatnonzero(np.bincount(text)).tolist():
        # Extend all induced suffixes backwards through their runs of equal bytes, in lockstep.
        ends = np.concatenate(induced[byte])
        steps = positions_in_runs(run_length_at[ends])
        l_type = (np.repeat(ends, run_length_at[ends]) - steps)[
            np.argsort(steps, kind="stable")
        ]
        buckets.append(
            np.concatenate(
                [l_type, s_type[s_type_offsets[byte] : s_type_offsets[byte + 1]]]
            )
        )

        preceding = buckets[-1] - 1
        preceding = preceding[(preceding >= 0) & (text[preceding] > byte)]
        first_bytes = text[preceding]
        preceding = preceding[np.argsort(first_bytes, kind="stable")]
        offsets = sizes_to_offsets(np.bincount(first_bytes))
        for larger_byte in np.flatnonzero(np.diff(offsets)).tolist():
            induced[larger_byte].append(
                preceding[offsets[larger_byte] : offsets[larger_byte + 1]]
            )
    return np.concatenate(buckets)


def compute_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and the previous entry, capped at ``depth``."""
    prefixes = _prefix_windows(text, depth + 1)
    lcp = np.zeros(len(suffixes), np.int64)
    for start in range(1, len(suffixes), _ROWS_PER_STEP):
        batch = prefixes[suffixes[start - 1 : start + _ROWS_PER_STEP]]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, depth] = True
        lcp[start : start + _ROWS_PER_STEP] = mismatches.argmax(axis=1)
    return lcp


def _prefix_windows(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([text, np.zeros(depth, np.uint8)]), depth)
