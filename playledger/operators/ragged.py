"""Helpers for processing ragged arrays in NumPy as flat values and offsets."""

import numpy as np
import pyarrow as pa


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values of a list column and its row offsets. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten(), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated indices of all ``[start, end)`` ranges and the length of each range."""
    lengths = ends - starts
    return (
        np.arange(lengths.sum()) + np.repeat(ends - np.cumsum(lengths), lengths),
        lengths,
    )


def gather_indices(
    offsets: np.ndarray, list_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat element indices and the lengths of the selected lists."""
    return expand_ranges(offsets[list_indices], offsets[list_indices + 1])


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix with one row per vector."""
    return (
        flatten_lists(vectors)[0]
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
