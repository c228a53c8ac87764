"""Test suffix sorting against Python's sort, and substring deduplication against brute-force window counts."""

import hashlib
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm import jobs
from playledger.llm.repeats import find_repeats, remove_repeats
from playledger.llm.suffix_array import COVER, PERIOD, SuffixSorter
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows_equal, get_data_folder, get_physical_plan


def compute_expected_repeats(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[offset : offset + window]
        for text in texts
        for offset in range(len(text) - window + 1)
    )
    for (key, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for offset in range(len(text) - window + 1):
            if window_counts[text[offset : offset + window]] > 1:
                repeat_mask[offset : offset + window] = b"x" * window
        removed_spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", repeat_mask)
        ]
        yield key, removed_spans, bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"aab\0"]),
            st.integers(1, 150),
        ),
        max_size=6,
    )
)
def test_concatenated_buckets_equal_suffix_array(runs):
    text = b"".join(pattern * count for pattern, count in runs) * 2
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), bucket_size=100
    )
    assert [offset for bucket in buckets for offset in bucket] == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )


def test_bucket_size_is_bounded_when_all_suffixes_share_prefix():
    buckets = SuffixSorter(np.ones(50_000, np.uint8)).buckets(
        np.arange(50_000), bucket_size=1_000
    )
    assert max(map(len, buckets)) < 2_500


def test_suffix_array_dedup_matches_reference(spark):
    data_dir = get_data_folder("sf0.001")
    expected = []
    for key, removed_spans, retained_bytes in compute_expected_repeats(
        read_table_rows(data_dir, "documents", "doc_id", "text"), 200
    ):
        removed_length = sum(span["end"] - span["start"] for span in removed_spans)
        expected.append(
            (
                key,
                removed_length + len(retained_bytes),
                removed_length,
                len(removed_spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert_rows_equal(jobs.suffix_array_dedup(spark, data_dir), expected)


def test_handles_edge_case_rows_and_window_boundaries(spark, as_if_large):
    letters = "".join(Random(0).choices("abcdefgh", k=3_000))
    texts = [
        f"1{letters[:200]}2",
        f"3{letters[:200]}4",
        f"5{letters[300:499]}6",
        f"7{letters[300:499]}8",
    ]
    texts += [
        letters[600:750],
        letters[750:900],
        letters[600:900],
        "z" * 200,
        "y" * 201,
    ]
    texts += [
        f"{letters[1000:1300]}-{letters[1000:1300]}",
        letters[1400:1800] + "klm" * 68 + letters[1800:2200],
    ]
    rows = make_edge_case_documents() + list(enumerate(texts, 200))
    assert_rows_equal(
        find_repeats(create_documents_df(spark, rows)).select(
            "doc_id", "removed", "kept"
        ),
        compute_expected_repeats(rows, 200),
    )


@pytest.mark.parametrize("window", [9, 200])
def test_splitting_skewed_anchors_preserves_all_matches(spark, window):
    rng, passage = Random(1), generate_text(9, 60)
    texts = [
        f"{generate_text(rng.randrange(90), 30)} {passage[: rng.choice([90, 170, 600])]} {generate_text(rng.randrange(90), 30)}"
        for _ in range(120)
    ]
    rows = list(enumerate(texts))
    result_df = find_repeats(
        create_documents_df(spark, rows), window, shard_fragments=5
    )
    assert_rows_equal(
        result_df.select("doc_id", "removed", "kept"),
        compute_expected_repeats(rows, window),
    )


def test_remove_repeats_respects_utf8_boundaries_and_drops_fully_duplicated_documents(
    spark,
):
    shared_text = generate_text(1, 60)
    docs_df = create_documents_df(
        spark,
        [
            (1, f"aé{shared_text}é!"),
            (2, f"b©{shared_text}è?"),
            (3, shared_text),
            (4, None),
            (5, ""),
            (None, "x"),
        ],
    )
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(1, "a!"), (2, "b?"), (4, None), (5, ""), (None, "x")]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "kept"),
        [(*row, "extra") for row in expected],
    )


def test_filtering_emptied_documents_does_not_reevaluate_udf(spark):
    plan = get_physical_plan(
        remove_repeats(create_documents_df(spark, [(1, generate_text(1, 60))]))
    )
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1


def test_handles_empty_input(spark):
    assert find_repeats(create_documents_df(spark, [])).isEmpty()
