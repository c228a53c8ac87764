"""Vectorized word splitting and n-gram hashing. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from playledger.llm.arrays import lengths_to_offsets, from_binary, mix64, to_binary
from playledger.operators.ragged import parent_indices, expand_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of many texts: flat ``codes`` into a ``vocabulary``, with text offsets in ``bounds``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. Nulls are treated as empty."""
        data, text_offsets = from_binary(texts)
        in_word = word_byte_mask(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        encoded = to_binary(
            data[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
        )

    def windows(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the 64-bit hash, text index and first word index of every n-gram of ``width`` words within a text.

        With ``keep_short``, a text with at least one word but fewer than ``width`` yields a single window.
        """
        lengths = np.diff(self.bounds)
        window_counts = np.maximum(lengths - width + 1, (lengths > 0) * keep_short)
        starts, _ = expand_ranges(self.bounds[:-1], self.bounds[:-1] + window_counts)
        text_indices = parent_indices(lengths_to_offsets(window_counts))

        # Zero-pad each text so that a short text's window does not overlap the next text.
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(False)), np.uint64
        )
        padded = np.zeros(len(self.codes) + (len(lengths) + 1) * width, np.uint64)
        padded[np.arange(len(self.codes)) + parent_indices(self.bounds) * width] = (
            word_hashes[self.codes]
        )
        hashes = padded[:-width].copy()
        for shift in range(1, width):
            hashes *= _HASH_BASE
            hashes += padded[shift : shift - width]
        return mix64(hashes[starts + text_indices * width]), text_indices, starts
