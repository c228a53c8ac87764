"""Readers for input tables, each stored in the data folder as ``NAME.parquet`` (a single file or a folder)."""

import re

from pyspark.sql import DataFrame, SparkSession

from playledger.schemas import INPUT_SCHEMAS, struct_of
from playledger.sources import files
from playledger.workspace import get_size_setting_bytes

_MIN_BYTES_TO_REPARTITION = 2**20


def repartition_single_file(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition a single-file table with low read parallelism. Small files and other tables are not shuffled."""
    spark = df.sparkSession
    path = f"{data_dir}/{name}.parquet"
    if not files.is_file(spark, path):
        return df
    parallelism = spark.sparkContext.defaultParallelism
    size_bytes = files.total_bytes(spark, path)
    max_read_tasks = min(
        files.count_row_groups(spark, path),
        size_bytes / get_size_setting_bytes(spark, "spark.sql.files.openCostInBytes"),
    )
    if size_bytes < _MIN_BYTES_TO_REPARTITION or 2 * max_read_tasks > parallelism:
        return df
    return df.repartition(parallelism, "_metadata.row_index")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    df = spark.read.schema(struct_of(INPUT_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )
    return repartition_single_file(df, data_dir, name)


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables and return them in the order given."""
    return [read_input(spark, data_dir, name) for name in names]


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path``. By default, each micro-batch is sized to one full split per core."""
    reader = spark.readStream.schema(struct_of(schema))
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    batch_bytes = spark.sparkContext.defaultParallelism * get_size_setting_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream, picking up new files as they are added."""
    # The streaming file source accepts a single file only through a glob pattern.
    glob_pattern = re.sub(r"([\\*?\[\]{}])", r"\\\1", data_dir) + f"/{{{name}.parquet}}"
    return repartition_single_file(
        stream_files(spark, glob_pattern, INPUT_SCHEMAS[name]), data_dir, name
    )
