"""Detect licence notices at the paragraph level. The scan uses only built-in Spark functions and needs no shuffle.

A sparse logistic regression on word unigrams and bigrams classifies each paragraph as a licence family or *unknown*.
A prediction is confirmed only if the paragraph also contains most of the bigrams in one of that family's templates.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_union,
    coalesce,
    col,
    concat,
    element_at,
    exp,
    explode,
    from_json,
    get,
    lit,
    lower,
    pmod,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from playledger.functions.columns import let, with_computed_columns
from playledger.llm import license_notices as notices
from playledger.llm.arrays import lengths_to_offsets
from playledger.llm.frames import unwrap_row, wrap_row
from playledger.llm.sampling import bounded_sample
from playledger.llm.softmax import Ftrl, SparseRows, fit_calibrated

UNKNOWN = "unknown"
MAX_BACKGROUND_DOCUMENTS = 1_000

# A newline ends a paragraph if it follows the end of a sentence or precedes a blank line. Others are just line wraps.
_PARAGRAPH_BREAK = r"[.!?\n][ \t\r]*+\n"
# Drop articles and version numbers, which do not help identify the family.
_WORD_BREAK = r"[^\p{L}]+"
_STOP_WORDS = ("", "a", "an", "the", "v", "version")
_SPELLINGS = {"licence": "license", "cc0": "cczero"}

_ROWS_PER_FAMILY = 120
_MAX_BACKGROUND_SIMILARITY = 0.6
_TRAINER = Ftrl(alpha=0.7, l1=0.2, l2=0.01, epochs=12)


@dataclass(frozen=True)
class LicenseModel:
    """Trained model: class intercepts, per-class weights for each n-gram, and template bigrams for each family.

    The first entry in ``classes`` is the unknown class. Intercepts and weights are already temperature-scaled.
    """

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    templates: dict[str, list[list[str]]]


def _typed_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _split_paragraphs(text: Column | str) -> Column:
    return split(coalesce(text, lit("")), _PARAGRAPH_BREAK)


def _tokenize(paragraph: Column) -> Column:
    normalized = lower(paragraph)
    for variant, canonical in _SPELLINGS.items():
        normalized = replace(normalized, lit(variant), lit(canonical))
    return F.filter(
        split(normalized, _WORD_BREAK), lambda word: ~word.isin(*_STOP_WORDS)
    )


def _extract_ngrams(words: Column, vocabulary: list[str] | None = None) -> Column:
    """Return the distinct unigrams and bigrams, limited to those made of ``vocabulary`` words if one is given."""
    if vocabulary is not None:
        words = transform(words, lambda word: when(word.isin(vocabulary), word))

    def build_ngrams(tokens: Column) -> Column:
        def build_bigram(word: Column, index: Column) -> Column:
            return when(
                word.isNotNull(), concat(word, lit(" "), get(tokens, index + 1))
            )

        return array_compact(array_union(tokens, transform(tokens, build_bigram)))

    return let(words, build_ngrams)


def _collect_ngrams(spark: SparkSession, texts: list[str]) -> dict[str, list[str]]:
    """Collect the n-grams of a small list of texts, using the same Spark expressions as the scan."""
    texts_df = spark.range(1, numPartitions=1).select(
        explode(_typed_literal(sorted(set(texts)), "array<string>"))
    )
    return dict(
        texts_df.select("col", _extract_ngrams(_tokenize(col("col")))).collect()
    )


def _generate_examples(family: notices.LicenseFamily) -> Iterator[str]:
    grants = [
        grant.format(name)
        for name in family.names + family.identifiers
        for grant in notices.GRANT_TEMPLATES
    ]
    notice_texts = [
        *map(notices.IDENTIFIER_LINE.format, family.identifiers),
        *family.passages,
    ]
    for example in grants + 3 * notice_texts:
        yield example
        yield f"{notices.COPYRIGHT_LINE} {example}"


def _build_templates(family: notices.LicenseFamily) -> list[str]:
    key_phrases = [
        phrase.format(name)
        for name in family.names
        for phrase in notices.GRANT_KEY_PHRASES
    ]
    return [
        *key_phrases,
        *map(notices.IDENTIFIER_LINE.format, family.identifiers),
        *family.passages,
    ]


def _template_similarity(ngrams: Column, templates: Column) -> Column:
    """Return the highest fraction of any template's bigrams contained in ``ngrams``."""
    return array_max(
        transform(
            templates,
            lambda template: size(array_intersect(template, ngrams)) / size(template),
        )
    )


def _sample_background(
    docs: DataFrame,
    text: str,
    vocabulary: list[str],
    templates: list,
    max_documents: int,
) -> list:
    """Collect in-vocabulary n-grams from one paragraph per sampled document, skipping likely licence notices."""
    texts_df = docs.select(col(text).alias("text"))
    sample = bounded_sample(texts_df, ["text"], max_documents, texts_df.count())
    paragraph = let(
        _split_paragraphs("text"),
        lambda parts: get(parts, pmod(F.hash("text"), size(parts))),
    )
    ngrams_df = sample.select(
        _extract_ngrams(_tokenize(paragraph), vocabulary).alias("grams")
    )
    similarity = _template_similarity(
        col("grams"), _typed_literal(templates, "array<array<string>>")
    )
    return [
        ngrams
        for ngrams, score in ngrams_df.select("grams", similarity).collect()
        if score < _MAX_BACKGROUND_SIMILARITY
    ]


def train_license_model(
    docs: DataFrame,
    text: str = "text",
    families: Mapping[str, notices.LicenseFamily] = notices.FAMILIES,
    max_documents: int = MAX_BACKGROUND_DOCUMENTS,
) -> LicenseModel:
    """Train a classifier on example notices for ``families``, with all other text as the unknown class.

    One paragraph is sampled from each of up to ``max_documents`` rows of ``docs`` as background text. These paragraphs
    serve as examples of the unknown class and as context for some of the synthetic examples. If ``docs`` is empty,
    only the built-in examples are used.
    """
    other_grants = [
        grant.format(name)
        for name in notices.OTHER_LICENSE_NAMES
        for grant in notices.GRANT_TEMPLATES
    ]
    examples = {
        UNKNOWN: 2 * other_grants
        + 6 * list(notices.NEGATIVE_EXAMPLES)
        + [""] * _ROWS_PER_FAMILY
    }
    for name, family in families.items():
        class_examples = list(_generate_examples(family))
        examples[name] = list(
            islice(cycle(class_examples), max(len(class_examples), _ROWS_PER_FAMILY))
        )
    template_texts = {
        name: _build_templates(family) for name, family in families.items()
    }
    ngrams_by_text = _collect_ngrams(
        docs.sparkSession, sum([*examples.values(), *template_texts.values()], [])
    )
    templates = {
        name: sorted(
            {
                tuple(ngram for ngram in ngrams_by_text[phrase] if " " in ngram)
                for phrase in phrases
            }
        )
        for name, phrases in template_texts.items()
    }
    features = sorted({ngram for ngrams in ngrams_by_text.values() for ngram in ngrams})
    vocabulary = [ngram for ngram in features if " " not in ngram]
    background = _sample_background(
        docs, text, vocabulary, sum(templates.values(), []), max_documents
    )

    contexts = cycle(
        [ngrams for paragraph in background for ngrams in (paragraph, [], [])] or [[]]
    )
    labelled = [(0, ngrams) for ngrams in background]
    for label, class_examples in enumerate(examples.values()):
        labelled += [
            (label, ngrams_by_text[example] + next(contexts))
            for example in class_examples
        ]
    feature_ids = {ngram: index for index, ngram in enumerate(features)}
    row_features = [
        sorted({feature_ids[ngram] for ngram in ngrams if ngram in feature_ids})
        for _, ngrams in labelled
    ]
    offsets = lengths_to_offsets([len(indices) for indices in row_features])
    rows = SparseRows(
        offsets, np.array(sum(row_features, []), np.int64), np.ones(offsets[-1])
    )
    fitted = fit_calibrated(
        rows, np.array([label for label, _ in labelled]), len(examples), _TRAINER
    )

    weights = dict(
        zip(
            np.take(features, fitted.features).tolist(),
            (fitted.weights.T / fitted.temperature).tolist(),
        )
    )
    return LicenseModel(
        list(examples),
        (fitted.intercepts / fitted.temperature).tolist(),
        weights,
        templates,
    )


def _classify(ngrams: Column, model: LicenseModel) -> Column:
    """Predict a paragraph's most likely ``family`` and its ``probability`` from the paragraph's n-grams."""
    weights = _typed_literal(model.weights, "map<string, array<double>>")
    logits = aggregate(
        F.filter(ngrams, lambda ngram: ngram.isin(list(model.weights))),
        _typed_literal(model.intercepts, "array<double>"),
        lambda acc, ngram: zip_with(
            acc, weights[ngram], lambda logit, weight: logit + weight
        ),
    )

    def select_top_class(scores: Column) -> Column:
        max_score = array_max(scores)
        family = element_at(
            _typed_literal(model.classes, "array<string>"),
            array_position(scores, max_score).cast("int"),
        )
        sum_exp = aggregate(
            scores, lit(0.0), lambda acc, score: acc + exp(score - max_score)
        )
        return struct(family.alias("family"), (1 / sum_exp).alias("probability"))

    return let(logits, select_top_class)


def _detect_notices(
    paragraphs: Column,
    model: LicenseModel,
    min_probability: float,
    min_similarity: float,
) -> Column:
    template_ngrams = [
        ngram
        for group in model.templates.values()
        for template in group
        for ngram in template
    ]
    vocabulary = sorted(
        {word for ngram in [*model.weights, *template_ngrams] for word in ngram.split()}
    )
    templates = _typed_literal(model.templates, "map<string, array<array<string>>>")

    def build_finding(ngrams: Column, index: Column, prediction: Column) -> Column:
        finding = let(
            _template_similarity(ngrams, templates[prediction["family"]]),
            lambda similarity: struct(
                index.alias("paragraph"),
                prediction["family"].alias("family"),
                prediction["probability"].alias("probability"),
                similarity.alias("similarity"),
                (similarity >= min_similarity).alias("confirmed"),
            ),
        )
        return when(
            (prediction["family"] != UNKNOWN)
            & (prediction["probability"] >= min_probability),
            finding,
        )

    def scan_paragraph(paragraph: Column, index: Column) -> Column:
        ngrams_expr = _extract_ngrams(_tokenize(paragraph), vocabulary)
        return let(
            ngrams_expr,
            lambda ngrams: let(
                _classify(ngrams, model),
                lambda pred: build_finding(ngrams, index, pred),
            ),
        )

    return array_compact(transform(paragraphs, scan_paragraph))


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    text: str = "text",
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Add ``license``, ``probability``, ``similarity``, ``licenses`` and ``findings`` columns to each document.

    A finding is a paragraph classified as a licence family with at least ``min_probability``. It is ``confirmed`` if
    its template similarity is at least ``min_similarity``. ``licenses`` lists the confirmed families. ``license``,
    ``probability`` and ``similarity`` come from the most probable confirmed finding, with ties going to the first. If
    there is none, as for null or empty text, ``license`` is ``unknown`` and both scores are null. Rows are scanned
    independently, so duplicate rows get the same result.
    """
    # Keep these steps separate, or Spark would scan a local table during planning, before constant-folding the model.
    with_paragraphs = with_computed_columns(
        wrap_row(docs), paragraphs=_split_paragraphs(col("row")[text])
    )
    scanned = with_computed_columns(
        with_paragraphs,
        findings=_detect_notices(
            col("paragraphs"), model, min_probability, min_similarity
        ),
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    max_probability = array_max(confirmed["probability"])
    best_finding = get(
        F.filter(confirmed, lambda finding: finding["probability"] == max_probability),
        0,
    )
    return unwrap_row(
        scanned,
        license=coalesce(best_finding["family"], lit(UNKNOWN)),
        probability=best_finding["probability"],
        similarity=best_finding["similarity"],
        licenses=sort_array(array_distinct(confirmed["family"])),
        findings=col("findings"),
    )
