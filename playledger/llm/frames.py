"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from playledger.llm.arrays import MAX_SLICE_BYTES
from playledger.workspace import materialize, get_size_setting_bytes, get_task_count

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size at roughly the operators' chunk size for the rest of the session.

    An executor holds several off-heap copies of each batch, which takes hundreds of megabytes at Spark's default size.
    """
    spark.conf.set(
        _BATCH_BYTES,
        min(get_size_setting_bytes(spark, _BATCH_BYTES), MAX_SLICE_BYTES * 7 // 8),
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query built and run in this context as soon as it finishes.

    Spark otherwise keeps them until a later garbage collection, and they can be as large as the corpus.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and clean up its upstream shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df.select("*"))


def map_sorted(
    df: DataFrame, key: str, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Repartition by ``key`` to match cluster parallelism, then apply ``func`` to each partition in key order."""
    return (
        df.repartition(get_task_count(df.sparkSession), key)
        .sortWithinPartitions(key)
        .mapInArrow(func, schema)
    )


def utf8_bytes(text: Column | str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def total_bytes(df: DataFrame, text_col: str) -> int:
    """Return the total size of a string column in bytes."""
    return df.agg(F.sum(octet_length(text_col))).first()[0] or 0


def wrap_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``columns`` alongside it."""
    return df.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()]
    )


def unwrap_row(df: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct and append ``results``, which replace any columns with the same name."""
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return df.select(
        *passthrough_cols, *[column.alias(name) for name, column in results.items()]
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns."""
    wrapped_df = wrap_row(df, result=struct_col)
    return unwrap_row(
        wrapped_df,
        **{
            name: col("result")[name]
            for name in wrapped_df.schema["result"].dataType.names
        }
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform pseudorandom number in [0, 1) that is stable across runs and retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53
