"""Find near-duplicate sets with MinHash LSH, then verify the candidates by exact Jaccard similarity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    md5,
    pmod,
    sequence,
    size,
    unhex,
    xxhash64,
)

from playledger.operators.ragged import from_matrix, flatten_lists
from playledger.operators.skew import HotKeys, salted_join
from playledger.workspace import materialize

# The false negative rate at similarity s is (1 - s ** HASHES_PER_BAND) ** NUM_BANDS: under 1% at 0.7, regardless of
# the number of sets. Using more and longer bands reduces false positive candidates on very large inputs.
NUM_BANDS = 26
HASHES_PER_BAND = 5

_SEED = 20240101

# Target number of sets per bucket split. Larger buckets are split to distribute their comparisons across tasks.
_SETS_PER_SPLIT = 200


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _buckets(items_col: str, bands: int, band_size: int) -> Column:
    seeds = np.random.default_rng(_SEED).integers(
        0, 2**64, (bands, band_size), np.uint64
    )

    @arrow_udf("array<bigint>")
    def minhash_buckets(sets: pa.Array) -> pa.Array:
        elements, offsets = flatten_lists(sets)
        encoded = elements.dictionary_encode()
        uniques = encoded.dictionary.to_numpy().view(np.uint64)
        codes = encoded.indices.to_numpy().astype(np.intp)
        keys = np.zeros((bands, len(sets)), np.uint64)
        for (band, _), seed in np.ndenumerate(seeds):
            keys[band] = _splitmix64(
                keys[band]
                ^ np.minimum.reduceat(_splitmix64(uniques ^ seed)[codes], offsets[:-1])
            )
        return from_matrix(keys.view(np.int64).T)

    return minhash_buckets(items_col)


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*[f"other_{name}" for name in df.columns])


def _find_candidate_pairs(
    df: DataFrame, threshold: float, bands: int, band_size: int
) -> DataFrame:
    """Return pairs of sets that share an LSH bucket and are close enough in size to meet the threshold."""
    hashed_df = df.withColumns(
        {"size": size("items"), "buckets": _buckets("items", bands, band_size)}
    ).drop("items")
    buckets_df = materialize(hashed_df).select(
        "content", "size", explode("buckets").alias("bucket")
    )
    # Nearly all buckets contain a single set and are filtered out here.
    bucket_sizes_df = (
        buckets_df.groupBy("bucket")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > 1)
    )
    buckets_df = materialize(salted_join(buckets_df, bucket_sizes_df, "bucket"))

    num_splits = ceil(col("crowd") / _SETS_PER_SPLIT)
    left_df = buckets_df.select(
        "bucket",
        pmod(xxhash64("content"), num_splits).alias("piece"),
        "content",
        "size",
    )
    right_df = buckets_df.select(
        "bucket", explode(sequence(lit(0), num_splits - 1)), "content", "size"
    )
    return (
        left_df.join(
            right_df.toDF("bucket", "piece", "other_content", "other_size"),
            ["bucket", "piece"],
        )
        .filter(col("content") < col("other_content"))
        .filter(
            least("size", "other_size") / greatest("size", "other_size") >= threshold
        )
        .select("content", "other_content")
        .distinct()
    )


def _verify_candidate_pairs(
    distinct_df: DataFrame, candidates_df: DataFrame, threshold: float
) -> DataFrame:
    """Compute exact Jaccard similarity for candidate pairs of distinct sets and keep those that meet the threshold."""
    intersection_size = size(array_intersect("items", "other_items"))
    jaccard = intersection_size / (
        size("items") + size("other_items") - intersection_size
    )
    candidates_df = materialize(candidates_df)
    return (
        HotKeys(candidates_df, "other_content")
        .join(
            salted_join(candidates_df, distinct_df, "content"),
            _with_other_prefix(distinct_df),
        )
        .select(
            "content",
            "other_content",
            intersection_size.alias("shared"),
            jaccard.alias("jaccard"),
        )
        .filter(col("jaccard") >= threshold)
    )


def find_similar_sets(
    df: DataFrame,
    threshold: float,
    bands: int = NUM_BANDS,
    band_size: int = HASHES_PER_BAND,
) -> DataFrame:
    """Return pairs ``set_id < other_set_id`` with a Jaccard similarity of at least ``threshold``.

    ``df`` must have a unique ``set_id`` and non-empty, sorted, distinct ``items`` (BIGINT). Identical sets are
    deduplicated before the search, so they are never missed and add no search cost. Other pairs are found if all
    ``band_size`` hashes match in at least one band.
    """
    content_hash = unhex(md5(col("items").cast("string")))
    df = materialize(df.select("set_id", "items", content_hash.alias("content")))
    distinct_df = materialize(df.select("content", "items").distinct())
    self_pairs_df = distinct_df.select("content", "content", size("items"), lit(1.0))
    similar_df = _verify_candidate_pairs(
        distinct_df,
        _find_candidate_pairs(distinct_df, threshold, bands, band_size),
        threshold,
    ).union(self_pairs_df)

    set_ids_df = df.select("set_id", "content")
    hot_keys = HotKeys(set_ids_df, "content", _SETS_PER_SPLIT)
    matches_df = hot_keys.join(set_ids_df, similar_df).select(
        col("set_id").alias("first_id"),
        (col("content") == col("other_content")).alias("equal"),
        col("other_content").alias("content"),
        "shared",
        "jaccard",
    )
    pairs_df = hot_keys.join(set_ids_df, matches_df).filter(
        ~col("equal") | (col("first_id") < col("set_id"))
    )
    return pairs_df.select(
        least("first_id", "set_id").alias("set_id"),
        greatest("first_id", "set_id").alias("other_set_id"),
        col("shared").cast("bigint"),
        "jaccard",
    )
