"""Process Arrow batches as flat NumPy arrays, in chunks small enough to bound a task's memory usage."""

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_SLICE_BYTES = 2**21
MAX_SLICE_ROWS = 2**13


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise retain their peak memory."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def from_binary(
    values: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat data array and row offsets of a string or binary column. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    values = values.fill_null(b"") if values.null_count else values
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return data, (offsets - offsets[0]) // data.itemsize


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column by splitting ``data`` into rows at the given element ``offsets``."""
    byte_offsets = pa.array(np.asarray(offsets) * data.itemsize).cast(pa.int32())
    data_buffer = pa.py_buffer(np.ascontiguousarray(data))
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, byte_offsets.buffers()[1], data_buffer],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def chunk_ranges(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES, max_rows: int = MAX_SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive row slices within ``max_bytes`` and ``max_rows``. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = max(start + 1, min(byte_limit_end, start + max_rows))
        yield slice(start, end)
        start = end


def split_text_batches(
    batches: Iterable[pa.Array], max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split the batches of a string column into chunks using :func:`chunk_ranges`."""
    return (
        texts[row_slice]
        for texts in batches
        for row_slice in chunk_ranges(texts, max_bytes)
    )


def split_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = MAX_SLICE_BYTES,
    max_rows: int = MAX_SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by applying :func:`chunk_ranges` to their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_ranges(batch["text"], max_bytes, max_rows)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer ``key``, ending each batch at the first key boundary once it has ``min_rows``."""
    buffer, buffered_rows, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        group_starts = run_offsets(keys)[int(keys[0] == last_key) : -1]
        start = 0
        while (
            index := np.searchsorted(
                group_starts, start + max(0, min_rows - buffered_rows)
            )
        ) < len(group_starts):
            yield pa.concat_batches([*buffer, batch[start : group_starts[index]]])
            buffer = []
            buffered_rows = 0
            start = group_starts[index]
        buffer.append(batch[start:])
        buffered_rows = buffered_rows + len(keys) - start
        last_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)
