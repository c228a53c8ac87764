"""Deterministic, size-bounded sampling of training data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from playledger.llm.frames import deterministic_uniform

# Pre-filter to this multiple of the sample size, plus a small margin, so that no task has to send a full sample.
_OVERSAMPLING_FACTOR = 1.2
_EXTRA_SAMPLE_ROWS = 40


def bounded_sample(
    df: DataFrame, key_cols: Sequence[str], max_rows: int, population_size: Column | int
) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``key_cols``, so the result does not depend on partitioning.

    ``population_size`` is the total row count. For a class-balanced sample, pass an expression for the size of the
    row's class multiplied by the number of classes.
    """
    approx_rank = deterministic_uniform(*key_cols, lit("sample")) * population_size
    return (
        df.filter(approx_rank < max_rows * _OVERSAMPLING_FACTOR + _EXTRA_SAMPLE_ROWS)
        .orderBy(approx_rank)
        .limit(max_rows)
    )
