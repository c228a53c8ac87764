"""Document-level language identification using logistic regression on TF-IDF weighted character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    map_from_arrays,
    when,
)

from playledger.llm.arrays import from_binary, chunk_ranges, value_counts, to_binary
from playledger.llm.frames import Batches, with_struct_fields
from playledger.llm.sampling import bounded_sample
from playledger.llm.softmax import Ftrl, SoftmaxModel, SparseRows, fit_calibrated

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 4_000
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
# Cap the batch size so that a text index and a feature index can be packed into 32 bits.
_MAX_TEXTS_PER_BATCH = 2 ** (32 - _FEATURE_BITS) - 1
_CHARACTERS_AT_ONCE = 2**18
_HASH_BASE = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Trained model: the known ``languages``, per-feature IDF weights, and an optional classifier."""

    languages: list[str]
    idf: np.ndarray
    classifier: SoftmaxModel | None


def _ngram_keys(code_points: np.ndarray, text_ids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield packed (text index, feature index) keys for the n-grams that start in one chunk of code points."""
    hashes = np.zeros(len(code_points), np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        count = max(0, min(_CHARACTERS_AT_ONCE, len(code_points) - offset))
        hashes = (
            (hashes[:count] ^ hashes[:count] >> 15)
            + code_points[offset : offset + count]
            + 1
        ) * _HASH_BASE
        keys = text_ids[:count] << _FEATURE_BITS | hashes >> 32 - _FEATURE_BITS
        yield (
            keys[text_ids[:count] == text_ids[offset : offset + count]]
            if offset
            else keys
        )


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count hashed character 1- to 3-grams in each text, after lowercasing it and padding both ends with a space."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), "", " "
    )
    code_points = np.frombuffer(
        from_binary(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.uint32), pc.utf8_length(padded).to_numpy()
    )
    keys, counts = np.empty(0, np.uint32), np.empty(0)
    for start in range(0, len(code_points), _CHARACTERS_AT_ONCE):
        chunk = slice(start, start + _CHARACTERS_AT_ONCE + _MAX_NGRAM_LENGTH - 1)
        new_keys, new_counts = value_counts(
            np.concatenate([*_ngram_keys(code_points[chunk], text_ids[chunk])])
        )
        if start:
            new_keys, inverse = np.unique(
                np.append(keys, new_keys), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.append(counts, new_counts))
        keys, counts = new_keys, new_counts
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    )
    return SparseRows(
        offsets, keys & (1 << _FEATURE_BITS) - 1, counts.astype(np.float32)
    )


def _count_ngrams_in_chunks(texts: pa.Array) -> Iterator[tuple[slice, SparseRows]]:
    return (
        (rows, count_ngrams(texts[rows]))
        for rows in chunk_ranges(texts, _CHARACTERS_AT_ONCE // 2, _MAX_TEXTS_PER_BATCH)
    )


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    values = (1 + np.log(counts.values)) * idf.take(counts.features)
    norms = np.sqrt(counts.sums(values**2)).astype(np.float32)
    return replace(counts, values=values / np.repeat(norms, np.diff(counts.bounds)))


def _count_document_frequencies(batches: Batches) -> Batches:
    doc_freqs = np.zeros(2**_FEATURE_BITS, np.int64)
    for batch in batches:
        for _, counts in _count_ngrams_in_chunks(batch["text"]):
            np.add.at(doc_freqs, counts.features, 1)
    yield pa.record_batch(
        {"feature": np.flatnonzero(doc_freqs), "documents": doc_freqs[doc_freqs > 0]}
    )


def _compute_idf(labelled: DataFrame, num_docs: int) -> np.ndarray:
    """Compute smoothed IDF weights over all rows. Collects one row per hashed feature to the driver."""
    partial_counts = labelled.select("text").mapInArrow(
        _count_document_frequencies, "feature long, documents long"
    )
    features, counts = (
        partial_counts.groupBy("feature").sum("documents").toArrow().columns
    )
    doc_freqs = np.zeros(2**_FEATURE_BITS)
    doc_freqs[features.to_numpy()] = counts.to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _extract_ngram_features(batches: Batches) -> Batches:
    for batch in batches:
        for rows, counts in _count_ngrams_in_chunks(batch["text"]):
            features, values = (
                to_binary(array, counts.bounds)
                for array in (counts.features, counts.values)
            )
            yield pa.record_batch(
                {"lang": batch["lang"][rows], "features": features, "counts": values}
            )


def _null_if_no_letters(text: str) -> Column:
    """Return the text as valid UTF-8, or null if it contains no letters."""
    return when(col(text).rlike(r"\p{L}"), make_valid_utf8(text))


def train_language_model(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_rows: int = MAX_TRAINING_ROWS,
    trainer: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train on rows with a non-null ``label`` and at least one letter in ``text``. Rows are not deduplicated.

    Document frequencies are computed over all eligible rows. The weights are fitted on a sample of at most
    ``max_rows``, balanced across languages as far as their row counts allow. If no rows are eligible, the model has no
    languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES``.
    """
    labelled = labelled.select(
        _null_if_no_letters(text).alias("text"), col(label).cast("string").alias("lang")
    ).dropna()
    class_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(class_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} holds more than {MAX_LANGUAGES} languages")
    if not class_counts:
        return LanguageModel([], np.ones(2**_FEATURE_BITS, np.float32), None)

    languages = sorted(class_counts)
    idf = _compute_idf(labelled, sum(class_counts.values()))
    class_size = map_from_arrays(
        lit(list(class_counts)), lit(list(class_counts.values()))
    )[col("lang")]
    sample = bounded_sample(
        labelled, ["text", "lang"], max_rows, class_size * float(len(class_counts))
    )
    sample = sample.mapInArrow(
        _extract_ngram_features, "lang string, features binary, counts binary"
    ).toArrow()
    features, offsets = from_binary(sample["features"].combine_chunks(), np.uint32)
    counts = SparseRows(
        offsets, features, from_binary(sample["counts"].combine_chunks(), np.float32)[0]
    )
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    return LanguageModel(
        languages,
        idf,
        fit_calibrated(_tf_idf(counts, idf), labels, len(languages), trainer),
    )


def _predict(model: LanguageModel, texts: pa.Array) -> Iterator[pa.StructArray]:
    class_names = pa.array([UNDETERMINED, *model.languages])
    for rows, counts in _count_ngrams_in_chunks(texts):
        probabilities = np.zeros((len(counts), len(class_names)))
        if model.classifier:
            probabilities[:, 1:] = model.classifier.probabilities(
                _tf_idf(counts, model.idf)
            )
            probabilities[texts[rows].is_null().to_numpy(False)] = 0
        predictions = class_names.take(probabilities.argmax(axis=1))
        yield pa.StructArray.from_arrays(
            [predictions, probabilities.max(axis=1)], ["lang_pred", "score"]
        )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add each document's predicted language as ``lang_pred`` and its calibrated probability as ``score``.

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the first language in code point order. The broadcast model holds at most one weight per language and
    hashed feature.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = cloudpickle.loads(broadcast_model.value)
        return (pa.concat_arrays([*_predict(local_model, texts)]) for texts in batches)

    return with_struct_fields(docs, predict(_null_if_no_letters(text)))
