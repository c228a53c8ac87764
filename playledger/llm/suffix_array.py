"""Blockwise suffix sorting with a difference cover (Kärkkäinen, Theoretical Computer Science 387, 2007).

A sample of the suffixes is ranked first: those whose position modulo a period lies in a difference cover. For any two
positions, some shift smaller than the period maps both to sampled positions. Suffixes that share a prefix of one period
can therefore be ordered by comparing two ranks, however long their common prefix is. The suffix array is then produced
one bucket at a time, so only one bucket's sort keys are in memory at once.
"""

from collections.abc import Iterator

import numpy as np

from playledger.llm.arrays import run_offsets
from playledger.operators.ragged import expand_ranges

BUCKET_SIZE = 2**15

# Every residue modulo the period is the difference of two elements of the cover.
PERIOD = 64
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_OVERSAMPLING = 16


def substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Return a zero-copy view of ``data`` with the ``length`` bytes at each position as one sortable value."""
    return np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))


class SuffixSorter:
    """Sorts suffixes of the bytes in ``text``."""

    def __init__(self, text: np.ndarray):
        self._heads = substrings(
            np.append(text, np.zeros(3 * PERIOD, np.uint8)), PERIOD
        )
        self._random = np.random.default_rng(0)
        residues = np.arange(PERIOD)
        is_sampled = np.isin((residues[:, None] + residues) % PERIOD, COVER)
        self._steps = (is_sampled[:, None] & is_sampled).argmax(axis=2)
        self._slots = np.searchsorted(COVER, residues)
        self._ranks = self._rank_sample(
            (np.arange(0, len(text) + PERIOD, PERIOD)[:, None] + COVER).ravel()
        )

    def _by_head(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort suffixes by their first ``PERIOD`` bytes and return the order and the offsets of equal-prefix runs."""
        prefixes = self._heads[positions]
        # Presort on the first eight bytes as integers to speed up the slower string sort.
        order = np.argsort(prefixes.view(">u8")[:: PERIOD // 8].astype(np.uint64))
        order = order[np.argsort(prefixes[order], kind="stable")]
        return order, run_offsets(prefixes[order])

    def _rank_sample(self, sample: np.ndarray) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. A sampled position shifted by whole periods is also sampled."""
        order, offsets = self._by_head(sample)
        ranks = np.empty(len(sample), np.int64)
        indices = np.arange(len(sample))
        stride = len(COVER)
        while True:
            sizes = np.diff(offsets)
            ranks[order] = np.repeat(indices[offsets[:-1]], sizes)
            is_tied = np.repeat(sizes > 1, sizes)
            order, indices = order[is_tied], indices[is_tied]
            if not len(order):
                return ranks
            # If the lookahead is out of bounds, the suffix that starts later is shorter and sorts first.
            lookahead = order + stride
            keys = (ranks[order] << 32) + np.where(
                lookahead < len(ranks), ranks.take(lookahead, mode="clip"), -lookahead
            )
            key_order = np.argsort(keys)
            order = order[key_order]
            offsets = run_offsets(keys[key_order])
            stride = 2 * stride

    def _rank(self, sampled_positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            sampled_positions // PERIOD * len(COVER)
            + self._slots[sampled_positions % PERIOD]
        ]

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes that share their first ``PERIOD`` bytes.

        The result is negative, zero or positive where ``left`` is less than, equal to or greater than ``right``.
        """
        shifts = self._steps[left % PERIOD, right % PERIOD]
        return self._rank(left + shifts) - self._rank(right + shifts)

    def sort(self, positions: np.ndarray) -> np.ndarray:
        """Return ``positions``, which must be distinct, sorted in suffix order."""
        order, offsets = self._by_head(positions)
        positions = positions[order]
        starts = offsets[:-1]
        ends = offsets[1:]
        # Quicksort all runs of ties at once.
        while (is_unsorted := ends - starts > 1).any():
            starts = starts[is_unsorted]
            ends = ends[is_unsorted]
            indices, sizes = expand_ranges(starts, ends)
            suffixes = positions[indices]
            pivots = positions[self._random.integers(starts, ends)]
            signs = np.sign(self._compare(suffixes, np.repeat(pivots, sizes)))
            partition_order = np.argsort(
                3 * np.repeat(np.arange(len(sizes)), sizes) + signs, kind="stable"
            )
            positions[indices] = suffixes[partition_order]
            pivot_indices = indices[signs[partition_order] == 0]
            starts = np.append(starts, pivot_indices + 1)
            ends = np.append(pivot_indices, ends)
        return positions

    def _bucket_of(self, positions: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Return each suffix's bucket id: the number of sorted ``splitters`` that are less than it."""
        prefixes = self._heads[positions]
        splitter_prefixes = self._heads[splitters]
        low = np.searchsorted(splitter_prefixes, prefixes)
        tied = np.flatnonzero(splitter_prefixes.take(low, mode="clip") == prefixes)
        high = np.searchsorted(splitter_prefixes, prefixes[tied], "right")
        while len(tied):
            mid = (low[tied] + high) // 2
            is_greater = self._compare(positions[tied], splitters[mid]) > 0
            low[tied], high = np.where(is_greater, mid + 1, low[tied]), np.where(
                is_greater, high, mid
            )
            tied, high = tied[low[tied] < high], high[low[tied] < high]
        return low.astype(np.min_scalar_type(len(splitters)))

    def buckets(
        self, positions: np.ndarray, bucket_size: int = BUCKET_SIZE
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the distinct ``positions`` in consecutive buckets of about ``bucket_size``."""
        n_buckets = len(positions) // bucket_size + 2
        sample = self._random.choice(
            positions, min(len(positions), n_buckets * _OVERSAMPLING), replace=False
        )
        if not len(sample):
            return
        splitters = self.sort(sample)[
            np.arange(1, n_buckets) * len(sample) // n_buckets
        ]
        bucket_ids = np.concatenate(
            [
                self._bucket_of(chunk, splitters)
                for chunk in np.array_split(positions, n_buckets)
            ]
        )
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            yield self.sort(positions[bucket_ids == bucket_id])


def repeated_windows(
    text: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the ``positions`` whose ``length``-byte window also occurs at another of them.

    Duplicate windows are adjacent in suffix order, so only neighbours are compared.
    """
    windows = substrings(text, length)
    is_duplicate = np.zeros(len(text), bool)
    previous = positions[:0]
    for bucket in SuffixSorter(text).buckets(positions):
        suffixes = np.append(previous, bucket)
        sorted_windows = windows[suffixes]
        matches = np.flatnonzero(sorted_windows[1:] == sorted_windows[:-1])
        is_duplicate[suffixes[matches]] = is_duplicate[suffixes[matches + 1]] = True
        previous = suffixes[-1:]
    return is_duplicate[positions]
