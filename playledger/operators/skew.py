"""Join strategies for skewed keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. Here one side is
nearly always an aggregate, so hot keys are detected and salted explicitly.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from playledger.workspace import (
    materialize_with_metrics,
    get_size_setting_bytes,
    get_task_count,
)

MIN_SPLIT_ROWS_SETTING = "spark.playledger.skew.minRows"
DEFAULT_MIN_SPLIT_ROWS = 200_000

_SALT = "_salt"
_SPLITS_PER_TASK = 2
_BUCKETS_PER_SPLIT = 32
_BYTES_PER_FIELD = 16


def get_min_split_rows(spark: SparkSession) -> int:
    """Return the row count below which a key is not worth splitting."""
    return int(spark.conf.get(MIN_SPLIT_ROWS_SETTING, str(DEFAULT_MIN_SPLIT_ROWS)))


class HotKeys:
    """Detect keys with too many rows for one task and determine how many salt values each needs.

    Rows are counted per hash bucket of the key; the number of buckets depends on the cluster, not the data. A bucket
    is hot if it exceeds half the average row count per task. The few non-skewed keys in a hot bucket are salted too,
    which does not affect results. ``fan_out`` is the estimated number of output rows per input row.
    """

    def __init__(self, rows: DataFrame, key: str, fan_out: int = 1):
        spark = rows.sparkSession
        splits = _SPLITS_PER_TASK * get_task_count(spark)
        bucket = pmod(
            xxhash64(col(key).try_cast(rows.schema[key].dataType)),
            lit(splits * _BUCKETS_PER_SPLIT),
        )
        counts = dict(rows.groupBy(bucket).count().collect())
        split_size = max(
            1, get_min_split_rows(spark) / fan_out, sum(counts.values()) / splits
        )
        hot_buckets = {
            f"{idx}L": math.ceil(count / split_size)
            for idx, count in counts.items()
            if count > split_size
        }

        self.join_columns = [key, _SALT] if hot_buckets else [key]
        if hot_buckets:
            salt_counts = expr(
                f"map({', '.join(f'{idx}, {num_salts}' for idx, num_salts in hot_buckets.items())})"
            )
            self._pieces = coalesce(try_element_at(salt_counts, bucket), lit(1))

    def __bool__(self) -> bool:
        return _SALT in self.join_columns

    def split(self, rows: DataFrame) -> DataFrame:
        """Add a salt column if there are hot keys.

        The salt hashes the row and its partition ID, so it is stable on task retries and still spreads duplicate rows.
        """
        if not self:
            return rows
        salt = pmod(xxhash64(*rows.columns, spark_partition_id()), self._pieces)
        return rows.withColumn(
            _SALT, when(self._pieces > 1, salt).otherwise(0).cast("int")
        )

    def replicate(self, right_df: DataFrame) -> DataFrame:
        """Replicate each row on the right side of the join once per salt value of its key."""
        return (
            right_df.withColumn(_SALT, explode(sequence(lit(0), self._pieces - 1)))
            if self
            else right_df
        )

    def join(
        self, rows: DataFrame, right_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` with ``right_df`` on the key. Supports inner, left, semi and anti joins.

        Always uses a sort-merge join: Spark estimates the size of exploded arrays from their compressed files and
        would otherwise broadcast far too much data.
        """
        return (
            self.split(rows)
            .join(self.replicate(right_df).hint("merge"), self.join_columns, how)
            .drop(_SALT)
        )

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the non-skewed rows and the hot-key rows. The latter is ``None`` if there are no hot keys."""
        if not self:
            return rows, None
        return rows.filter(self._pieces == 1), rows.filter(self._pieces > 1)


def salted_join(
    rows: DataFrame, right_df: DataFrame, key: str, how: str = "inner", fan_out: int = 1
) -> DataFrame:
    """Join two large tables, salting hot keys in ``rows``. Detecting them costs an extra scan of its key column."""
    return HotKeys(rows, key, fan_out).join(rows, right_df, how)


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and estimate its size in bytes."""
    row_bytes = lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    materialized_df, metrics = materialize_with_metrics(df, size=F.sum(row_bytes))
    return materialized_df, metrics["size"] or 0


def can_broadcast(df: DataFrame, size: int) -> bool:
    """Return whether ``size`` bytes is within the broadcast join threshold of the DataFrame's session."""
    return size <= get_size_setting_bytes(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )


def broadcast_or_salted_join(
    rows: DataFrame, right_df: DataFrame, size: int, key: str, how: str = "inner"
) -> DataFrame:
    """Broadcast-join ``right_df`` (at most ``size`` bytes) if it fits the threshold; otherwise use a salted join."""
    if can_broadcast(right_df, size):
        return rows.join(broadcast(right_df), key, how)
    return salted_join(rows, right_df, key, how)


def join_dimension(
    rows: DataFrame, dimension_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a typically small dimension table, measuring its size to choose the join strategy."""
    return broadcast_or_salted_join(
        rows, *materialize_with_size(dimension_df), key, how
    )
