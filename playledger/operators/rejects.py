"""Split accepted and rejected rows. Validation steps record a rejection reason in ``error`` instead of failing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows without an error, dropping the ``error`` column."""
    return validated_df.filter(col("error").isNull()).drop("error")


def filter_rejected(validated_df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the rejected rows, plus their error as ``reason``."""
    return validated_df.filter(col("error").isNotNull()).select(
        *columns, col("error").alias("reason")
    )
