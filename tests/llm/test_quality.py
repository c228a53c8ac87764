"""Test quality statistics against a pure Python reference and evaluate the boosted trees on held-out labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm import jobs
from playledger.llm.boosting import fit_forest
from playledger.llm.quality import (
    score_quality,
    compute_text_statistics,
    train_quality_model,
)
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    read_table_rows,
    split_words,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def compute_expected_quality(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*"aA é\n\r\t#|\xa0😀\0", "a " * 7, "b a\n"])).map(
            "".join
        )
    )
)
def test_text_statistics_match_reference(texts):
    counts = compute_text_statistics(pa.array(texts, pa.string()))
    assert list(zip(*[counts[name] for name in COUNT_COLUMNS])) == [
        compute_expected_quality(text)[:5] for text in texts
    ]


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3_000, 3))
    labels = (
        np.sin(9 * features[:, 0])
        + 3 * features[:, 0]
        - 3 * features[:, 1]
        + np.cos(9 * features[:, 2])
        > 0
    )
    forest = fit_forest(features, labels, np.array([1, -1, 0]))
    assert ((forest.probabilities(features) > 0.5) == labels).mean() > 0.85

    def get_score_deltas(feature_index):
        grid = np.repeat(features[:50], 40, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 40), 50)
        return np.diff(forest.probabilities(grid).reshape(50, 40))

    assert (
        get_score_deltas(0).min() >= -1e-12
        and get_score_deltas(1).max() <= 1e-12
        and get_score_deltas(2).min() < 0 < get_score_deltas(2).max()
    )


def test_quality_rules_job_matches_reference(spark, sample_data):
    result = collect_sorted_rows(jobs.quality_rules(spark, sample_data))
    documents = read_table_rows(sample_data, "documents", "doc_id", "text")
    assert [row[:7] for row in result] == [
        (key, *compute_expected_quality(text)) for key, text in documents
    ]
    assert {row[6:8] for row in result} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_model_predicts_held_out_labels(spark, sample_data):
    docs_df, labels_df = (
        jobs.read_table(spark, sample_data, name) for name in ("documents", "labels")
    )
    scored_df = score_quality(
        docs_df,
        train_quality_model(docs_df, labels_df.where("doc_id % 2 = 0"), max_rows=150),
    )
    held_out = (
        scored_df.where("NOT base_failed")
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .toPandas()
    )
    assert (
        held_out.kept[held_out.quality == 1].mean() >= 0.98
        and held_out.kept[held_out.quality == 0].mean() <= 0.1
    )


@pytest.mark.parametrize(
    "labels", [[], [(None, 0), (8, None), (99, 1), (99, 0), (3, 1), (-2, 0), (1234, 0)]]
)
def test_edge_case_rows_fail_only_base_rules_without_usable_negative_examples(
    spark, as_if_large, labels
):
    docs_df = create_documents_df(spark, make_edge_case_documents())
    model = train_quality_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    expected = [
        (
            key,
            *compute_expected_quality(text),
            not compute_expected_quality(text)[-1],
            "extra",
        )
        for key, text in make_edge_case_documents()
    ]
    assert_rows_equal(
        score_quality(docs_df, model).select(
            "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "row"
        ),
        expected,
    )


def test_handles_empty_input(spark):
    docs_df = create_documents_df(spark, [])
    assert score_quality(
        docs_df, train_quality_model(docs_df, create_df(spark, LABELS_SCHEMA, [(1, 1)]))
    ).isEmpty()
