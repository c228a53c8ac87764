"""Length-limited canonical Huffman coding with independently decodable blocks."""

from functools import cached_property

import numpy as np

from playledger.llm.arrays import lengths_to_offsets, run_offsets

# A code plus its bit offset within the first byte (up to 7) must fit in a single 32-bit read.
MAX_CODE_LENGTH = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``; unused ids get length 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990).
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"cannot give {len(used_ids)} ids codes of up to {max_bits} bits; the most is {MAX_CODE_LENGTH}"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids].astype(np.int64)
    levels, items = [], leaves[:0]
    for _ in range(max_bits):
        merged = np.append(leaves, items[:-1:2] + items[1::2])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(leaves))
        items = merged[order]

    lengths = np.zeros(len(counts), np.uint8)
    num_items = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        num_leaves = int(is_leaf[:num_items].sum())
        lengths[used_ids[:num_leaves]] += 1
        num_items = 2 * (num_items - num_leaves)
    return lengths


class CanonicalCode:
    """Canonical Huffman code built from ``lengths``, with codes assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths
        self._longest = int(lengths.max(initial=1))
        self._in_order = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ]
        self._slots = 1 << (self._longest - lengths[self._in_order].astype(np.int64))
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[self._in_order] = (
            lengths_to_offsets(self._slots)[:-1].astype(np.uint64) << 64 - self._longest
        )

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each bit string of the longest code length to the id whose code is its prefix."""
        return np.repeat(self._in_order.astype("<u4"), self._slots)

    def encode(self, ids: np.ndarray, block_ids: int) -> tuple[bytes, np.ndarray]:
        """Encode non-empty ``ids``, returning the bitstream and the bit offset of each block of ``block_ids`` ids."""
        lengths = self._lengths[ids]
        if not lengths.all():
            raise ValueError("an id that was not counted has no code")
        bit_offsets = lengths_to_offsets(lengths)
        starts = bit_offsets[:-1]
        # At least one code starts in every 32-bit word, and it may overflow into the next word.
        shifted = self._codes[ids] >> (starts & 31).view(np.uint64)
        word_pairs = np.bitwise_or.reduceat(shifted, run_offsets(starts >> 5)[:-1])
        words = np.append(word_pairs >> 32, np.uint64(0))
        words[1:] |= word_pairs
        return (
            words.astype(">u4").tobytes()[: (bit_offsets[-1] + 7) // 8],
            starts[::block_ids],
        )

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, block_ids: int
    ) -> np.ndarray:
        """Decode the block at each bit offset in ``checkpoints`` into a row of ids. Short blocks are padded.

        Decoding is vectorized across blocks, with one table lookup per id.
        """
        padded = payload + bytes(4 * block_ids + 4)
        words = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.int64
        )
        ids = np.empty((block_ids, len(checkpoints)), "<u4")
        bit_offsets = checkpoints.astype(np.int64)
        max_shift = 32 - self._longest
        mask = (1 << self._longest) - 1
        for step_ids in ids:
            step_ids[:] = self._table.take(
                (words.take(bit_offsets >> 3) >> (max_shift - (bit_offsets & 7))) & mask
            )
            bit_offsets += self._lengths.take(step_ids)
        return ids.T
