"""Read and write JSON Lines, the interchange format between the crawler and the recommender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct, when
from pyspark.sql.types import StructType

from playledger.functions.columns import with_computed_columns
from playledger.functions.strict_json import parse_object
from playledger.schemas import struct_of

CORRUPT_COLUMN = "_corrupt_record"


def read_jsonl(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON Lines with the given ``schema``, or infer one at the cost of a second pass.

    A malformed line becomes a row with its text in ``_corrupt_record``, if the schema is inferred or has that column.
    """
    return spark.read.json(
        path,
        schema,
        allowSingleQuotes=False,
        allowNonNumericNumbers=False,
        columnNameOfCorruptRecord=CORRUPT_COLUMN,
    )


def drop_corrupt(df: DataFrame) -> DataFrame:
    """Drop the rows that ``read_jsonl`` could not parse. A clean file may have no ``_corrupt_record`` column."""
    if CORRUPT_COLUMN not in df.columns:
        return df
    # Spark only detects corruption in the fields a query reads, so reference them all to prevent column pruning.
    unpruned_df = with_computed_columns(df, _row=struct("*")).select("_row.*")
    return unpruned_df.filter(col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw ``line`` at ``path``, with a ``line_no`` that sorts by file path, then by position in the file."""
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(path, lineSep="\n").select(
        position.alias("line_no"), col("value").alias("line")
    )


def read_jsonl_with_errors(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Return each line's ``line_no`` and parsed fields. ``error`` and raw ``line`` are set only for corrupt lines."""
    parsed_df = with_computed_columns(
        read_lines(spark, path), record=parse_object(col("line"), struct_of(schema))
    )
    is_corrupt = col("record").isNull()
    error_columns = [
        when(is_corrupt, col("line")).alias("line"),
        when(is_corrupt, "not one JSON object").alias("error"),
    ]
    return parsed_df.select("line_no", "record.*", *error_columns)


def write_jsonl(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write ``df`` as JSON Lines and return a scan of the output. Fail if ``path`` exists unless ``replace`` is set."""
    df.write.json(path, mode="overwrite" if replace else "errorifexists")
    return read_jsonl(df.sparkSession, path, df.schema)
