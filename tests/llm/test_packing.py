"""Tests that packed sequences contain every token exactly once, are full and have balanced costs."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm import jobs
from playledger.llm.packing import assemble_sequences, assign_pieces, pack_documents
from tests.llm.corpora import (
    create_documents_df,
    library_ids,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows_equal, get_data_folder, collect_sorted_rows


def assert_contiguous_packing(pieces, capacity):
    """Assert that (sequence, offset, length) pieces are contiguous from offset 0, and return each sequence's length."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(pieces):
        assert offset == sequence_lengths[sequence] and 0 < length <= capacity - offset
        sequence_lengths[sequence] += length
    return sequence_lengths


def test_assigns_document_to_lowest_cost_sequence_with_capacity():
    # When the last document is assigned, the third sequence has the most tokens but the lowest cost.
    pieces = assign_pieces(np.array([7, 7, 4, 4, 1]), capacity=10, quadratic_cost=1)
    assert pieces.tolist() == [
        [0, 0, 7, 0, 0],
        [1, 0, 7, 1, 0],
        [2, 0, 4, 2, 0],
        [3, 0, 4, 2, 4],
        [4, 0, 1, 2, 8],
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 90), max_size=40), st.integers(1, 40))
def test_packs_all_tokens_into_fewest_sequences(lengths, capacity):
    pieces = assign_pieces(np.array(lengths, np.int64), capacity, 0.1)
    assert assert_contiguous_packing(pieces[:, :3].tolist(), 90) == dict(
        enumerate(lengths)
    )
    assert len(assert_contiguous_packing(pieces[:, [3, 4, 2]].tolist(), capacity)) == -(
        -sum(lengths) // capacity
    )


def test_balances_costs_better_than_concatenation():
    lengths = np.random.default_rng(0).integers(10, 900, 2_000)
    _, _, sizes, sequences, _ = assign_pieces(lengths, 2_048, 1).T
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, lengths.sum(), 2_048))
    assert (
        np.bincount(sequences, sizes**2).std()
        < 0.25 * np.bincount(boundaries[:-1] // 2_048, np.diff(boundaries) ** 2).std()
    )


def test_job_packs_sample_data(spark):
    folder = get_data_folder("sf0.001")
    ids_by_doc = {
        key: library_ids(text, 1)
        for key, text in read_table_rows(folder, "documents", "doc_id", "text")
    }
    pieces = jobs.sequence_packing(spark, folder).collect()
    assert assert_contiguous_packing([piece[:3] for piece in pieces], 10**6) == {
        key: len(token_ids) for key, token_ids in ids_by_doc.items()
    }
    for piece in pieces:
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )
    sequence_lengths = assert_contiguous_packing(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 2_048
    )
    assert 2_048 * len(sequence_lengths) - sum(sequence_lengths.values()) < 2_048


def test_packs_edge_cases_across_multiple_pools(spark, as_if_large):
    rows = make_edge_case_documents() + [(7, generate_text(7, 300))] * 40
    packed = pack_documents(
        create_documents_df(spark, rows), end_id=1, capacity=64, pool_bytes=20_000
    )
    pieces = packed.collect()
    actual = Counter(
        (piece.doc_id, *pair)
        for piece in pieces
        for pair in enumerate(np.frombuffer(piece.ids, "<u4"), piece.start)
    )
    assert actual == Counter(
        (key, *pair) for key, text in rows for pair in enumerate(library_ids(text, 1))
    )
    assert_contiguous_packing(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 64
    )

    sequences = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id] += piece.ids
    padded = [
        (sequence, (ids + b"\x09\0\0\0" * 64)[:256])
        for sequence, ids in sequences.items()
    ]
    assert_rows_equal(
        assemble_sequences(packed, pad_id=9, capacity=64).select("sequence_id", "ids"),
        padded,
    )


def test_packing_is_independent_of_input_partitioning(spark):
    docs = create_documents_df(
        spark, [(key, generate_text(key % 20, 50)) for key in range(60)]
    )
    single_partition, multi_partition = (
        pack_documents(docs.repartition(num_partitions), 1, 128, pool_bytes=5_000)
        for num_partitions in (1, 5)
    )
    assert collect_sorted_rows(single_partition) == collect_sorted_rows(multi_partition)


def test_empty_input(spark):
    assert pack_documents(create_documents_df(spark, []), end_id=1).isEmpty()
