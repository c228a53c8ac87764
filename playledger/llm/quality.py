"""Classify document quality with two heuristic rules, then boosted trees over document-level text statistics."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, make_valid_utf8

from playledger.llm.arrays import (
    split_batches,
    lengths_to_offsets,
    from_binary,
    value_counts,
    split_text_batches,
)
from playledger.llm.boosting import BoostingParams, Forest, fit_forest
from playledger.llm.frames import Batches, with_struct_fields
from playledger.llm.sampling import bounded_sample
from playledger.llm.words import WORD_PATTERN, Words
from playledger.operators.ragged import from_matrix, parent_indices, flatten_lists
from playledger.workspace import materialize_with_metrics

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
MAX_TRAINING_ROWS = 20_000

# Ratio features as (numerator, denominator, monotonic constraint): 1 is non-decreasing, -1 non-increasing, 0 unconstrained.
FEATURES = (
    ("n_symbols", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_echoed_words", "n_words", -1),
    ("n_shouted_words", "n_words", -1),
    ("n_exclamation_marks", "n_words", -1),
    ("n_digits", "word_chars", -1),
    ("n_lettered_words", "n_words", 1),
    ("n_distinct_words", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("n_full_stops", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)

_SHORT_WORD_LENGTH = 3
_OUTPUT_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def _count_distinct(
    doc_indices: np.ndarray, codes: np.ndarray, num_docs: int
) -> np.ndarray:
    return np.bincount(
        value_counts(doc_indices << 32 | codes)[0] >> 32, minlength=num_docs
    )


def _word_statistics(vocabulary: pa.Array) -> dict[str, np.ndarray]:
    """Compute each vocabulary word's contribution to the text statistics."""
    data, offsets = from_binary(vocabulary)
    words = vocabulary.view(pa.string())
    lengths = pc.utf8_length(words).to_numpy()
    char_sets = {
        "n_symbols": SYMBOLS,
        "n_exclamation_marks": b"!",
        "n_full_stops": b".",
        "n_digits": b"0123456789",
    }
    return {
        name: _segment_sums(np.isin(data, list(characters)), offsets)
        for name, characters in char_sets.items()
    } | {
        "word_chars": lengths,
        "n_short_words": lengths <= _SHORT_WORD_LENGTH,
        "n_shouted_words": pc.utf8_is_upper(words).to_numpy(False) & (lengths > 1),
        "n_lettered_words": pc.match_substring_regex(words, r"\pL").to_numpy(False),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    hashes, doc_indices, starts = words.windows(REPEAT_WINDOW)
    keys = hashes + doc_indices.astype(np.uint64)
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[order[duplicate_positions]] = is_repeated[
        order[duplicate_positions + 1]
    ] = True
    newly_covered = np.minimum(
        np.diff(starts[is_repeated], prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return np.bincount(
        doc_indices[is_repeated], newly_covered, len(words.bounds) - 1
    ).astype(np.int64)


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.match_substring_regex(lines, WORD_PATTERN).to_numpy(False)
    n_lines = _segment_sums(has_word, offsets)
    codes = lines.dictionary_encode().indices.to_numpy()
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - _count_distinct(
            parent_indices(offsets)[has_word], codes[has_word], len(texts)
        ),
    }


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the counts used for quality scoring. Texts must be valid UTF-8; all counts are 0 for a null text."""
    words = Words.of(texts)
    doc_indices = parent_indices(words.bounds)
    repeats_previous = (words.codes[1:] == words.codes[:-1]) & (
        doc_indices[1:] == doc_indices[:-1]
    )
    doc_word_keys, counts = value_counts(doc_indices << 32 | words.codes)
    codes = doc_word_keys & 2**32 - 1
    offsets = np.searchsorted(doc_word_keys, np.arange(len(texts) + 1) << 32)
    totals = {
        name: _segment_sums(stat[codes] * counts, offsets)
        for name, stat in _word_statistics(words.vocabulary).items()
    }
    return (
        totals
        | _line_counts(texts)
        | {
            "n_words": np.diff(words.bounds),
            "n_distinct_words": np.diff(offsets),
            "n_echoed_words": np.bincount(
                doc_indices[1:][repeats_previous], minlength=len(texts)
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
    )


def _build_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _fails_rules(counts: dict[str, np.ndarray]) -> np.ndarray:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def _build_training_rows(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        counts = compute_text_statistics(batch["text"])
        rows = np.column_stack([batch["good"].to_numpy(False), _build_features(counts)])
        yield pa.record_batch({"row": from_matrix(rows[~_fails_rules(counts)])})


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit the model on a sample of at most ``max_rows`` labelled documents, excluding those that fail the heuristic rules.

    A ``label`` of 0 marks low quality. Null labels and null keys are ignored, a key with several labels is low quality
    only if all of them are 0, and training rows are deduplicated. With no training data, the model keeps everything.
    """
    texts = docs.select(col(key).alias("key"), make_valid_utf8(text).alias("text"))
    doc_labels = labels.select(
        col(key).alias("key"), (col(label).cast("int") != 0).alias("good")
    ).dropna()
    doc_labels = doc_labels.groupBy("key").agg(F.max("good").alias("good"))
    doc_labels, metrics = materialize_with_metrics(
        doc_labels.join(texts.select("key").distinct(), "key", "semi")
    )
    sampled_docs = texts.join(
        broadcast(bounded_sample(doc_labels, ["key"], max_rows, metrics["rows"])), "key"
    )
    # A key can match any number of texts, so the row limit is applied again after the join.
    rows, metrics = materialize_with_metrics(
        sampled_docs.mapInArrow(_build_training_rows, "row array<double>").distinct()
    )
    sample, _ = flatten_lists(
        bounded_sample(rows, ["row"], max_rows, metrics["rows"]).toArrow()["row"]
    )
    sample = sample.to_numpy().reshape(-1, 1 + len(FEATURES))
    return fit_forest(
        sample[:, 1:],
        sample[:, 0],
        np.array([constraint for _, _, constraint in FEATURES]),
        settings,
    )


def score_quality(
    docs: DataFrame, model: Forest, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Add text statistics, ``base_failed``, the model's ``quality_score`` and the ``kept`` flag to each document.

    ``word_chars`` counts the code points in the ``n_words`` words, and ``n_symbols`` counts those in ``SYMBOLS``.
    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts words in
    repeated n-grams of length ``REPEAT_WINDOW``, compared by 64-bit hash.

    A text fails the heuristic rules if it has fewer than ``MIN_WORDS`` words, as null and empty texts do, or more than
    ``MAX_REPEAT_PERCENT`` percent repeated words. Any other text is kept if it scores at least ``min_score``. Rows are
    scored independently, so duplicate rows get the same result.
    """
    fields = [f"{name} long" for name in _OUTPUT_STATISTICS] + [
        "base_failed boolean",
        "kept boolean",
        "quality_score double",
    ]

    @arrow_udf(", ".join(fields))
    def score_texts(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_text_batches(text_batches):
            counts = compute_text_statistics(texts)
            failed = _fails_rules(counts)
            score = model.probabilities(_build_features(counts))
            results = {
                "base_failed": failed,
                "kept": ~failed & (score >= min_score),
                "quality_score": score,
            }
            yield pa.record_batch(
                {name: counts[name] for name in _OUTPUT_STATISTICS} | results
            ).to_struct_array()

    return with_struct_fields(docs, score_texts(make_valid_utf8(text)))
