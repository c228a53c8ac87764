"""Tests for language identification: n-gram features against naive counts, calibration and held-out accuracy."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from playledger.llm import jobs, language
from playledger.llm.language import (
    count_ngrams,
    identify_languages,
    train_language_model,
)
from playledger.llm.softmax import Ftrl, SparseRows, fit_temperature, softmax
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

LABELLED_TEXT_SCHEMA = "text STRING, lang STRING"

# Synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ne su",
    "bb": "sch ung ver ei ß",
    "cc": "да ре мо ст ни",
    "dd": "語 本 日 の は",
}


def test_ngram_counts_are_unaffected_by_chunking(monkeypatch):
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 7)
    texts = ["Abab ab", None, "", "ÉÉ語😀😀😀", "x" * 50]
    counts = count_ngrams(pa.array(texts))
    for index, text in enumerate(texts):
        padded = f" {(text or '').lower()} "
        expected = Counter(
            padded[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(padded) - size + 1)
        )
        assert sorted(counts.take(np.array([index])).values) == sorted(
            expected.values()
        )


def test_l1_penalty_drops_uninformative_features():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, 900)
    features = np.column_stack([labels, rng.integers(3, 500, 900)]).ravel()
    rows = SparseRows(np.arange(0, 1_801, 2), features, np.ones(1_800))
    model = Ftrl(l1=2).fit(rows, labels, 3)
    assert (
        model.features.tolist() == [0, 1, 2]
        and (model.logits(rows).argmax(axis=1) == labels).all()
    )


def test_fit_temperature_recovers_logit_scale():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5_000, 3))
    labels = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_job_is_accurate_and_calibrated_on_held_out_documents(spark, sample_data):
    labels = dict(read_table_rows(sample_data, "documents", "doc_id", "lang"))
    result = collect_sorted_rows(jobs.language_id(spark, sample_data))
    assert [row[:2] for row in result] == [
        (key, zlib.crc32(str(key).encode()) % 5 == 0) for key in labels
    ]
    correct, scores = np.array(
        [
            (prediction == labels[key], score)
            for key, held_out, prediction, score in result
            if held_out
        ]
    ).T
    assert (
        correct.mean() >= 0.98
        and abs(scores.mean() - correct.mean()) < 0.03
        and 0 < scores.min() <= scores.max() <= 1
    )


def test_handles_edge_cases_and_rare_language_in_small_sample(spark, as_if_large):
    sizes = {"aa": 900, "bb": 60, "cc": 60, "dd": 6}
    rows = [
        (generate_text(seed, 20, SYLLABLES[lang]), lang)
        for lang, size in sizes.items()
        for seed in range(size)
    ]
    rows += [(None, "ee"), ("12 !", "ee"), ("kalo", None), rows[0]]
    model = train_language_model(
        add_conflicting_columns(create_df(spark, LABELLED_TEXT_SCHEMA, rows)),
        max_rows=80,
    )
    assert model.languages == list(sizes)

    cases = {
        generate_text(-1, word_count, syllables): lang
        for lang, syllables in SYLLABLES.items()
        for word_count in (8, 60_000)
    }
    cases |= dict.fromkeys([None, "", " \n", "12 + 3 = 15", "😀"], "und")
    predictions = identify_languages(
        create_documents_df(spark, [(None, text) for text in 2 * list(cases)]), model
    ).collect()
    assert [row.lang_pred for row in predictions] == 2 * list(cases.values())
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row["row"] == "extra"
        for row in predictions
    )


@pytest.mark.parametrize(
    ("rows", "guesses"), [([], {"und"}), ([("kalo", "aa")], {"und", "aa"})]
)
def test_handles_empty_or_single_row_training_set(spark, rows, guesses):
    model = train_language_model(create_df(spark, LABELLED_TEXT_SCHEMA, rows))
    predictions = identify_languages(
        create_documents_df(spark, make_edge_case_documents()), model
    )
    assert {row.lang_pred for row in predictions.collect()} == guesses
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()
