"""Test tokenization against the library's full-text encoding, plus Huffman coding and token file round trips."""

import heapq
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from playledger.llm import jobs, tokenizing
from playledger.llm.huffman import CanonicalCode, code_lengths
from playledger.llm.token_files import read_token_files, write_token_files
from playledger.llm.tokenizing import Encoder
from tests.llm.corpora import (
    create_documents_df,
    library_ids,
    library_tokenizer,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows_equal, get_data_folder, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ᠎   　\x00'sa1é語😀!.,Z[",
    "  ",
    "\n\n",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    reference_tokenizer = library_tokenizer(request.param)
    return reference_tokenizer, Encoder(reference_tokenizer.to_str())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        max_size=6,
    )
)
def test_word_splitting_preserves_token_ids(encoders, texts):
    reference_tokenizer, encoder = encoders
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    expected = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_word_cache_overflow_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 100)
    encoder = Encoder(library_tokenizer().to_str())
    for text in [generate_text(seed % 3, 300) for seed in range(5)]:
        assert encoder.encode(pa.array([text]), 0)[0].tolist() == library_ids(text, 0)


@settings(deadline=None)
@given(st.lists(st.integers(1, 200), min_size=2, max_size=6))
def test_length_limited_code_is_optimal(counts):
    valid_lengths = [
        candidate
        for candidate in product((1, 2, 3), repeat=len(counts))
        if sum(2.0**-length for length in candidate) <= 1
    ]
    lengths = code_lengths(np.array(counts), 3)
    assert tuple(lengths) in valid_lengths and lengths @ counts == min(
        np.dot(candidate, counts) for candidate in valid_lengths
    )


def test_code_matches_huffman_cost_when_length_limit_is_not_binding():
    counts = np.random.default_rng(0).integers(1, 1_000, 500)
    heap, huffman_cost = sorted(counts), 0
    while len(heap) > 1:
        merged_weight = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged_weight)
        huffman_cost += merged_weight
    assert code_lengths(counts, 24) @ counts == huffman_cost
    with pytest.raises(ValueError, match="500 ids"):
        code_lengths(counts, 8)


def test_codes_are_canonical():
    payload, checkpoints = CanonicalCode(np.array([2, 0, 1, 3, 3], np.uint8)).encode(
        np.array([0, 2, 3, 4]), 2
    )
    assert payload == bytes([0b10_0_110_11, 0b1_0000000]) and checkpoints.tolist() == [
        0,
        3,
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=300),
    st.integers(6, 24),
    st.integers(1, 40),
)
def test_blocks_decode_independently(token_ids, max_bits, block_size):
    code = CanonicalCode(
        code_lengths(
            np.where(np.isin(np.arange(40), token_ids), 2 ** np.arange(40), 0), max_bits
        )
    )
    payload, checkpoints = code.encode(np.array(token_ids), block_size)
    assert (
        code.decode(payload, checkpoints, block_size).ravel()[: len(token_ids)].tolist()
        == token_ids
    )
    last_block = token_ids[(len(checkpoints) - 1) * block_size :]
    assert (
        code.decode(payload, checkpoints[-1:], block_size)[
            0, : len(last_block)
        ].tolist()
        == last_block
    )


def test_token_file_round_trip_matches_reference(spark):
    data_dir = get_data_folder("sf0.001")
    keys, token_ids = zip(
        *[
            (key, library_ids(text, 0))
            for key, text in read_table_rows(data_dir, "documents", "doc_id", "text")
        ]
    )
    checksums = [zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in token_ids]
    expected = zip(
        keys, accumulate(map(len, token_ids), initial=0), map(len, token_ids), checksums
    )
    assert_rows_equal(jobs.token_file_round_trip(spark, data_dir), expected)


def test_edge_case_rows_round_trip_in_key_order(spark, as_if_large, tmp_path):
    output_dir = tmp_path / "token files"
    rows = make_edge_case_documents()
    write_token_files(create_documents_df(spark, rows), str(output_dir), end_id=0)
    actual_rows = sorted(
        collect_sorted_rows(read_token_files(spark, str(output_dir))),
        key=lambda row: row[1],
    )
    keys, offsets, lengths, token_ids = zip(*actual_rows)
    assert keys == (None,) * 3 + tuple(
        sorted(key for key, _ in rows if key is not None)
    )
    assert offsets == tuple(accumulate(lengths[:-1], initial=0))
    expected = [
        (key, np.array(library_ids(text, 0), "<u4").tobytes()) for key, text in rows
    ]
    assert_rows_equal(pa.table({"key": keys, "ids": token_ids}), expected)
    assert sum(shard.stat().st_size for shard in output_dir.glob("*.huf")) < 1.2 * sum(
        lengths
    )


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    write_token_files(create_documents_df(spark, []), f"{tmp_path}/tokens", end_id=0)
    assert read_token_files(spark, f"{tmp_path}/tokens").isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, []), f"{tmp_path}/tokens", end_id=0
        )


def test_detects_corrupt_shard(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, [(1, generate_text(1, 100))]),
        f"{tmp_path}/tokens",
        end_id=0,
    )
    (shard,) = tmp_path.glob("tokens/*.huf")
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="is damaged"):
        read_token_files(spark, f"{tmp_path}/tokens").collect()
