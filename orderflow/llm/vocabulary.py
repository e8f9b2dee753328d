"""Byte-level BPE vocabularies and a batch tokenizer that encodes each distinct word only once per batch."""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from orderflow.llm.arrays import sizes_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that splits text before byte-level BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 leading bytes that cannot start whitespace. The pattern always splits before a space followed by one of these.
_IS_WORD_START_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)

_LONGEST_PLAIN_WORD = 1024

# BPE is quadratic in the length of an unbroken run, so chunks are capped at 16,384 characters. Decoding stays lossless.
_CHUNK_PATTERN = re.compile(r".{1,16384}+\Z|.{0,16383}\S(?=[ \n])|.{16384}", re.DOTALL)


@dataclass(frozen=True)
class Vocabulary:
    """A token-to-id mapping. The next unused id marks the end of a document and pads a stream's last sequence."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a file of base64 tokens and their ranks, by default from the ``TOKENIZER_DIR`` directory."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = map(bytes.split, file.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @cached_property
    def end_id(self) -> int:
        """The end-of-document token id."""
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> np.dtype:
        """The narrowest little-endian dtype that holds every token id."""
        return np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")

    @property
    def packed_end(self) -> bytes:
        """The end-of-document token id, serialized as bytes."""
        return np.array(self.end_id, self.dtype).tobytes()

    def encoding(self) -> tiktoken.Encoding:
        """Build an encoding with no special tokens, so input text cannot inject an end-of-document token."""
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


class BatchTokenizer:
    """Produces the same token ids as the vocabulary's encoding. Expensive to build, so reuse one per task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._encoding = vocabulary.encoding()
        self._token_sizes = np.zeros(vocabulary.end_id, np.int32)
        self._token_sizes[list(vocabulary.ranks.values())] = list(
            map(len, vocabulary.ranks)
        )

    def __call__(self, texts: list[bytes]) -> pa.Array:
        """Encode each UTF-8 text as packed token ids followed by the end-of-document id."""
        joined = b"".join(texts)
        text_offsets = sizes_to_offsets(map(len, texts))
        data = np.frombuffer(joined, np.uint8)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[_IS_WORD_START_BYTE[data[spaces + 1]]]] = is_boundary[
            text_offsets
        ] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = pc.dictionary_encode(_split_at_offsets(joined, word_offsets))
        tokens = self._encode_words(words.dictionary).take(words.indices)
        tokens_per_text = pa.ListArray.from_arrays(
            np.searchsorted(word_offsets, text_offsets).astype(np.int32), tokens
        )
        return pc.binary_join_element_wise(
            pc.binary_join(tokens_per_text, b""), self._vocabulary.packed_end, b""
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words that start at a guaranteed split point in a single call, and the rest individually."""
        _, offsets_buffer, data_buffer = words.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int32, len(words) + 1)
        data = np.frombuffer(bytes(data_buffer) + b" ", np.uint8)
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        is_batchable = (data[starts] == ord(" ")) & _IS_WORD_START_BYTE[
            data[starts + 1]
        ]
        is_batchable &= (sizes > 1) & (sizes <= _LONGEST_PLAIN_WORD)

        ids = self._encode(
            data[: offsets[-1]][np.repeat(is_batchable, sizes)].tobytes().decode()
        )
        id_offsets = np.searchsorted(
            sizes_to_offsets(self._token_sizes[ids]),
            sizes_to_offsets(sizes * is_batchable),
        )
        fallback_tokens = [
            b"".join(
                self._encode(chunk).tobytes()
                for chunk in _CHUNK_PATTERN.findall(word.decode())
            )
            for word in words.filter(~is_batchable).to_pylist()
        ]
        batched_tokens = _split_at_offsets(ids.tobytes(), id_offsets * ids.itemsize)
        return pc.replace_with_mask(
            batched_tokens,
            pa.array(~is_batchable),
            pa.array(fallback_tokens, pa.binary()),
        )

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode_ordinary(text), self._vocabulary.dtype)


def _split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
