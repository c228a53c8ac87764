"""Serving tables for the dashboard, stored in a relational database or in the warehouse."""

import logging
import re
import uuid
from collections.abc import Mapping
from contextlib import closing
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playledger.operators.ranking import LIST_LENGTH
from playledger.sources.warehouse import LookupSpec, Warehouse, validate_row_count
from playledger.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

URL_SETTING = "spark.playledger.serving.url"
PROPERTY_PREFIX = "spark.playledger.serving.property."

# Databases can only index text columns of bounded length.
_INDEXED_TEXT = "VARCHAR(255)"
# These databases require RENAME TABLE instead of ALTER TABLE ... RENAME.
_WITH_RENAME_STATEMENT = ("jdbc:derby:", "jdbc:db2:")


class ServingStore(Protocol):
    """Storage backend for serving tables, implemented by :class:`Database` and :class:`Warehouse`."""

    def load(
        self,
        name: str,
        rows: DataFrame,
        expected: int | None = None,
        lookup: LookupSpec = LookupSpec(),
    ) -> DataFrame:
        """Replace the table with ``rows`` after validating the ``expected`` row count, and return the new table."""

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table."""


class Database:
    """A relational database accessed by all executors over JDBC, with at most ``max_connections`` open at once.

    Reads are partitioned evenly over ``partition_range`` of the integer ``partition_column``, which is indexed for
    that purpose. Values outside the range are still read.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 5,
        partition_column: str = "rank",
        partition_range: range = range(1, LIST_LENGTH + 1),
    ):
        self.spark = spark
        self._split_by = partition_column
        self._connections = max_connections
        self._options = {
            "url": url,
            "batchsize": "10000",
            "fetchsize": "10000",
            **(properties or {}),
        }
        self._bounds = {
            "lowerBound": partition_range.start,
            "upperBound": partition_range.stop,
        }
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        self._jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    def load(
        self,
        name: str,
        rows: DataFrame,
        expected: int | None = None,
        lookup: LookupSpec = LookupSpec(),
    ) -> DataFrame:
        """Load and index a staging table, validate its row count, then swap it in within a single transaction."""
        staging_table, old_table = (
            f"{name}_{suffix}_{uuid.uuid4().hex[:8]}" for suffix in ("new", "old")
        )
        try:
            self._fill(staging_table, rows, lookup)
            if expected is not None:
                validate_row_count(
                    name,
                    self._scan(
                        f"(SELECT COUNT(*) AS n FROM {staging_table}) counted"
                    ).first()[0],
                    expected,
                )
            swap_statements = [self._rename(staging_table, name)]
            if self._exists(name):
                swap_statements = [
                    self._rename(name, old_table),
                    *swap_statements,
                    f"DROP TABLE {old_table}",
                ]
            self._execute(*swap_statements)
        finally:
            if self._exists(staging_table):
                self._execute(f"DROP TABLE {staging_table}")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table."""
        unpartitioned_df = self._scan(name)
        if self._split_by not in unpartitioned_df.columns:
            return unpartitioned_df
        return self._scan(
            name,
            partitionColumn=self._split_by,
            numPartitions=self._connections,
            **self._bounds,
        )

    def _scan(self, name: str, **options: str | int) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self._options, dbtable=name, **options)
            .load()
        )

    def _fill(self, name: str, rows: DataFrame, lookup: LookupSpec) -> None:
        varchar_columns = [
            f"`{column}` {_INDEXED_TEXT}"
            for column in lookup.columns
            if dict(rows.dtypes)[column] == "string"
        ]
        type_options = (
            {"createTableColumnTypes": ", ".join(varchar_columns)}
            if varchar_columns
            else {}
        )
        rows.write.format("jdbc").options(
            **type_options | self._options,
            dbtable=name,
            numPartitions=self._connections,
        ).save()
        for index_number, index in enumerate([lookup, LookupSpec((self._split_by,))]):
            if index.columns and set(index.columns) <= set(rows.columns):
                index_type = "UNIQUE INDEX" if index.unique else "INDEX"
                columns = ", ".join(map(self._dialect.quoteIdentifier, index.columns))
                self._execute(
                    f"CREATE {index_type} {name.rpartition('.')[2]}_{index_number} ON {name} ({columns})"
                )

    def _rename(self, old_name: str, new_name: str) -> str:
        new_name = new_name.rpartition(".")[2]
        if self._options["url"].startswith(_WITH_RENAME_STATEMENT):
            return f"RENAME TABLE {old_name} TO {new_name}"
        return self._dialect.renameTable(old_name, new_name)

    def _settings(self, table: str):
        options = self.spark._jvm.PythonUtils.toScalaMap(
            {**self._options, "dbtable": table}
        )
        return self._jdbc.JdbcOptionsInWrite(options)

    def _connect(self):
        return closing(
            self._dialect.createConnectionFactory(self._settings("none")).apply(-1)
        )

    def _exists(self, name: str) -> bool:
        with self._connect() as connection:
            return self._jdbc.JdbcUtils.tableExists(connection, self._settings(name))

    def _execute(self, *statements: str) -> None:
        """Execute raw SQL in a single transaction, for operations that Spark has no API for."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    jdbc_statement.executeUpdate(sql)
                connection.commit()
            except Exception:
                connection.rollback()
                raise


def embedded_database(spark: SparkSession, name: str = "playledger") -> Database:
    """Return an in-memory Derby database for local runs. It is visible only within the driver JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    # Derby stores text as CLOB, which it cannot compare, so disable predicate pushdown.
    return Database(
        spark, f"jdbc:derby:memory:{name};create=true", {"pushDownPredicate": "false"}
    )


def get_serving_store(
    spark: SparkSession, folder: str | None = None, relational: bool = False
) -> ServingStore:
    """Return the database configured in ``spark.playledger.serving.url``, falling back to a warehouse in ``folder``.

    Settings prefixed with ``spark.playledger.serving.property.`` are passed as JDBC properties. If ``relational`` is
    set and no URL is configured, return the embedded database in local mode and raise otherwise.
    """
    if url := spark.conf.get(URL_SETTING, None):
        jdbc_conf = {
            key: value
            for key, value in spark.conf.getAll.items()
            if key.startswith(PROPERTY_PREFIX)
        }
        return Database(
            spark,
            url,
            {
                key.removeprefix(PROPERTY_PREFIX): value
                for key, value in jdbc_conf.items()
            },
        )
    if not relational:
        return Warehouse(spark, folder)
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that every executor can reach"
        )
    return embedded_database(spark)


def publish(
    store: ServingStore,
    name: str,
    rows: DataFrame,
    lookup: LookupSpec = LookupSpec(),
    stored_rows: int | None = None,
) -> DataFrame:
    """Replace a serving table and read it back. Readers see the previous version until the load is validated.

    If ``rows`` is already materialized and counted, pass its row count as ``stored_rows``.
    """
    if stored_rows is None:
        rows, metrics = materialize_with_metrics(rows)
        stored_rows = metrics["rows"]
    if lookup.unique and (
        duplicate_key := rows.groupBy(*lookup.columns)
        .count()
        .filter(col("count") > 1)
        .first()
    ):
        raise ValueError(f"{name} would repeat a key: {duplicate_key.asDict()}")
    published_df = store.load(name, rows, stored_rows, lookup)
    log.info("published %d rows to %s", stored_rows, name)
    return published_df
