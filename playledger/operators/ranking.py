"""Top-k rows per group. Each task applies the limit before the shuffle, so no task receives a large group in full."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor

LIST_LENGTH = 10

# Compare similarities to nine decimal places so that floating-point summation order cannot affect tie-breaking.
SCORE_SCALE = 1e9


def quantize_score(score_col: str) -> Column:
    """Scale and round a floating-point score to an integer for ranking."""
    return floor(col(score_col) * SCORE_SCALE + 0.5)


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, adding a 1-based ``rank`` column."""
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def last_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values in each group."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_by).orderBy(*map(desc, order_by))
    )
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
