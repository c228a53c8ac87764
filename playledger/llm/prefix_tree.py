"""Find similar sets within a single task by traversing a prefix tree.

Sets are stored as paths of tokens in ascending order, with non-branching chains compressed into one edge. All sets
traverse the tree together as probes. The overlap with a prefix is computed once for all sets that share it, and a probe
is pruned from a subtree as soon as too few tokens remain on either side to reach the similarity threshold.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np

from playledger.llm.arrays import lengths_to_offsets, run_offsets
from playledger.operators.ragged import parent_indices


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.argmax(np.append(left[:length] != right[:length], True)))


def _token_bitmask(tokens: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (tokens & 63).astype(np.uint64)


class PrefixTree:
    """A prefix tree over non-empty, lexicographically sorted ``paths``, so every subtree is a contiguous range of them.

    ``sizes`` are the full set sizes, including any tokens that are unique to a set and omitted from its path.
    """

    def __init__(self, paths: list[np.ndarray], sizes: np.ndarray):
        self._paths, self._sizes = paths, sizes
        self._lengths = np.array([len(path) for path in paths])
        self._branch_depths = np.array(
            [0, *(_common_prefix_length(*pair) for pair in pairwise(paths))]
        )
        self._bounds = lengths_to_offsets(self._lengths)
        tokens = np.concatenate(paths)
        set_indices = parent_indices(self._bounds)
        self._entries = set_indices << 32 | tokens
        self._members = np.zeros((tokens.max() // 64 + 1, len(paths)), np.uint64)
        np.bitwise_or.at(
            self._members, (tokens >> 6, set_indices), _token_bitmask(tokens)
        )

    def _overlap(self, probes: np.ndarray, edge: np.ndarray) -> np.ndarray:
        starts = run_offsets(edge >> 6)[:-1]
        matches = (
            self._members[np.ix_(edge[starts] >> 6, probes)]
            & np.bitwise_or.reduceat(_token_bitmask(edge), starts)[:, None]
        )
        return np.bitwise_count(matches).sum(axis=0, dtype=np.int64)

    def _remaining(self, probes: np.ndarray, token: int) -> np.ndarray:
        return self._bounds[probes + 1] - np.searchsorted(
            self._entries, probes << 32 | token, "right"
        )

    def connect(
        self, labels: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, int]]:
        """Yield pairs that span each component of the similarity graph. Sets sharing a label count as already connected."""
        labels, all_probes = labels.copy(), np.arange(len(labels))
        stack = [(0, len(labels), 0, all_probes, np.zeros_like(all_probes))]
        while stack:
            low, high, start, probes, overlap = stack.pop()
            is_active = probes > low
            if (labels[low:high] == labels[low]).all():
                is_active &= labels[probes] != labels[low]
            probes, overlap = probes[is_active], overlap[is_active]
            if not len(probes):
                continue

            depth = (
                self._lengths[low]
                if high - low == 1
                else self._branch_depths[low + 1 : high].min()
            )
            max_remaining = self._lengths[low:high].max() - depth
            if depth > start:
                edge = self._paths[low][start:depth]
                overlap = overlap + self._overlap(probes, edge)
                max_remaining = np.minimum(
                    max_remaining, self._remaining(probes, edge[-1])
                )
            max_overlap = overlap + max_remaining
            min_union = self._sizes[probes] + self._sizes[low:high].min() - max_overlap
            is_candidate = (
                max_overlap * threshold.denominator >= min_union * threshold.numerator
            )
            probes, overlap = probes[is_candidate], overlap[is_candidate]

            if high - low > 1:
                child_bounds = [
                    low,
                    *(
                        np.flatnonzero(self._branch_depths[low + 1 : high] == depth)
                        + low
                        + 1
                    ),
                    high,
                ]
                stack += [
                    (*child, depth, probes, overlap)
                    for child in reversed(list(pairwise(child_bounds)))
                ]
            elif len(probes):
                matched_labels, first_indices = np.unique(
                    labels[probes], return_index=True
                )
                labels[np.isin(labels, matched_labels)] = labels[low]
                yield from ((low, probe) for probe in probes[first_indices])


def find_spanning_edges(
    tokens: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    threshold: Fraction,
) -> list[tuple[int, int]]:
    """Return spanning edges for the graph of set pairs with a Jaccard similarity of at least ``threshold``.

    ``offsets`` delimit each set's ``tokens``, which must be in ascending order. Tokens unique to one set may be omitted.
    """
    _, ranks, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts[ranks] > 1
    lengths = np.bincount(parent_indices(offsets)[is_shared], minlength=len(sizes))
    paths = np.split(np.cumsum(counts > 1)[ranks[is_shared]], np.cumsum(lengths)[:-1])
    candidates = np.flatnonzero(
        lengths * threshold.denominator >= sizes * threshold.numerator
    )
    if len(candidates) < 2:
        return []
    order = sorted(candidates, key=lambda index: paths[index].astype(">u4").tobytes())
    tree = PrefixTree([paths[index] for index in order], sizes[order])
    return [
        (order[left], order[right])
        for left, right in tree.connect(labels[order], threshold)
    ]
