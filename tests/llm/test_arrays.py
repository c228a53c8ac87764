"""Tests for rebatching and slicing Arrow batches."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from playledger.llm.arrays import from_binary, rebatch_by_key, chunk_ranges, to_binary


@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5), st.integers(1, 5))
def test_rebatch_keeps_key_groups_intact_and_bounds_batch_size(
    keys, batch_rows, min_rows
):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    groups = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", min_rows)
    ]
    assert sum(groups, []) == keys and sum(len(set(group)) for group in groups) == len(
        set(keys)
    )
    assert all(group.index(group[-1]) < min_rows for group in groups) and all(
        len(group) >= min_rows for group in groups[:-1]
    )


@given(st.lists(st.none() | st.binary(max_size=12)))
def test_chunks_cover_all_texts_within_size_limits(texts):
    column = pa.array(texts, pa.binary())
    chunks = [
        to_binary(*from_binary(column[row_range])).to_pylist()
        for row_range in chunk_ranges(column, max_bytes=8, max_rows=3)
    ]
    assert sum(chunks, []) == [text or b"" for text in texts]
    assert all(
        len(chunk) == 1 or len(chunk) <= 3 and sum(map(len, chunk)) <= 8
        for chunk in chunks
    )
