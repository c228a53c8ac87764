"""Helpers shared by the tests."""

import io
import math
import os
import weakref
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from playledger.schemas import INPUT_SCHEMAS, struct_of


def get_data_folder(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def timestamp_at_hour(hours: float) -> datetime:
    """Return the timestamp at an offset of ``hours`` from 2024-01-01 00:00 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def create_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples or dicts; ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(struct_of(INPUT_SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_inputs(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Append one Parquet file to each named input table in ``folder``."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
        )
    return str(folder)


def _sort_key(value) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 1, tuple(map(_sort_key, value))
    return (
        (0,)
        if value is None
        else (1, round(value, 7) if isinstance(value, float) else value)
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows into a sorted list of tuples of Python values."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=_sort_key)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual, expected = collect_sorted_rows(result), sorted(expected, key=_sort_key)
    mismatches = [
        pair
        for pair in zip(actual, expected)
        if pair[0] != pair[1] and not _is_close(*pair)
    ]
    assert len(actual) == len(expected) and not mismatches, (
        len(actual),
        len(expected),
        mismatches[:2],
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the SQL query's output."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    schemas = [
        [(field.name, field.type.id) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1]
    assert_rows_equal(actual, collect_sorted_rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def make_failing_connector() -> Callable[[], Callable]:
    """Return a fake connector whose calls always fail, reporting how many earlier exceptions are still in memory."""

    class ServiceError(Exception):
        pass

    def connect() -> Callable:
        live_errors = weakref.WeakSet()

        def make_error() -> ServiceError:
            live_errors.add(error := ServiceError(f"{len(live_errors)} in memory"))
            return error

        def call(request) -> None:
            try:
                raise make_error()
            except ServiceError as cause:
                raise ConnectionError(cause) from cause

        return call

    return connect


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Exercise the large-data code paths on small inputs: disable automatic broadcast joins and shuffle partition
# coalescing, lower the hot key threshold, and use small Arrow batches. The session time zone is far from UTC.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.playledger.skew.minRows": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.session.timeZone": "Australia/Adelaide",
}
