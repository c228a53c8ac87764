"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm import jobs
from playledger.llm.arrays import lengths_to_offsets
from playledger.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from playledger.llm.prefix_tree import find_spanning_edges
from playledger.llm.statements import JACCARD_COMPONENTS_SQL
from tests.llm.corpora import (
    find_connected_components,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    get_component_min_keys,
    query_expected_rows,
    split_words,
)
from tests.support import assert_rows_equal


def find_similar_pairs(sets, threshold):
    pairs = combinations(
        [(index, token_set) for index, token_set in enumerate(sets) if token_set], 2
    )
    candidates = (
        pair
        for pair in pairs
        if min(len(token_set) for _, token_set in pair)
        >= threshold * max(len(token_set) for _, token_set in pair)
    )
    return [
        (i, j)
        for (i, left), (j, right) in candidates
        if len(left & right) >= threshold * len(left | right)
    ]


def compute_expected_clusters(rows, width, threshold):
    word_lists = [
        split_words((text or "").encode().lower().decode()) for _, text in rows
    ]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]
    keys = [key for key, _ in rows]
    return list(
        zip(
            keys,
            map(len, shingle_sets),
            get_component_min_keys(
                keys, find_similar_pairs(shingle_sets, Fraction(str(threshold)))
            ),
        )
    )


def apply_random_edits(text, rng, edit_count):
    words = text.split()
    for _ in range(edit_count):
        words[rng.randrange(len(words))] = rng.choice("pqrs")
    return " ".join(words)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.frozensets(st.integers(0, 9).map(lambda token: 29 * token), min_size=1),
        min_size=1,
        max_size=25,
    ),
    st.sampled_from([Fraction(1, 2), Fraction(2, 3), Fraction(4, 5), Fraction(1)]),
)
def test_prefix_tree_components_match_brute_force(sets, threshold):
    sizes = np.array([len(token_set) for token_set in sets])
    tokens = np.array([token for token_set in sets for token in sorted(token_set)])
    edges = find_spanning_edges(
        tokens, lengths_to_offsets(sizes), sizes, np.arange(len(sets)), threshold
    )
    expected = find_similar_pairs(sets, threshold)
    assert {tuple(sorted(edge)) for edge in edges} <= set(expected) and len(
        edges
    ) < len(sets)
    assert find_connected_components(len(sets), edges) == find_connected_components(
        len(sets), expected
    )


def test_job_matches_reference_sql(spark, sample_data):
    assert_rows_equal(
        jobs.ngram_jaccard_join(spark, sample_data),
        query_expected_rows(sample_data, JACCARD_COMPONENTS_SQL),
    )


def test_handles_edge_cases_and_pair_at_threshold(spark, as_if_large):
    boundary_texts = [" ".join(map(str, range(count))) for count in (10, 11, 12)]
    rows = make_edge_case_documents() + list(enumerate(boundary_texts, 200))
    expected = compute_expected_clusters(rows, 3, 0.9)
    assert expected[-3:] == [(200, 8, 200), (201, 9, 201), (202, 10, 201)]
    assert_rows_equal(
        find_near_duplicate_groups(create_documents_df(spark, rows), 3, 0.9), expected
    )


def test_multi_chunk_candidate_groups_preserve_connectivity(spark):
    rng = Random(0)
    base = generate_text(7, 120)
    passage = generate_text(8, 200)
    texts = [
        apply_random_edits(base, rng, rng.choice([1, 3, 4, 5])) for _ in range(250)
    ]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], rng, 2))
    texts += [
        f"{passage} {generate_text(100 + i // 2, rng.randint(15, 40))}"
        for i in range(100)
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    expected = compute_expected_clusters(rows, 5, 0.8)
    assert 20 < len({row[2] for row in expected}) < 250
    assert_rows_equal(
        find_near_duplicate_groups(
            create_documents_df(spark, rows), chunk_tokens=15_000
        ),
        expected,
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    rows = [
        (None, text),
        (5, f"{text} more"),
        (5, f"{text} more"),
        (7, text),
        (5, other_text),
        (8, ""),
        (9, ""),
        (None, None),
    ]
    docs = create_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated.select("doc_id", "text", "row"),
        [(*rows[i], "extra") for i in (1, 4, 5, 6, 7)],
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_groups(create_documents_df(spark, []), threshold=0)
