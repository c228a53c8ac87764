"""Create, load, overwrite and compact catalog tables.

A table's data files live in a numbered version folder under its root. A reset or rewrite points the table at a new
folder in a single catalog call, so readers see either the old rows or the new ones, never a mix. Superseded folders are
logged and retained for in-flight readers until the warehouse's retention policy removes them.
"""

import hashlib
import logging
import math
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from playledger.schemas import struct_of
from playledger.sources import files
from playledger.workspace import resolve_output_folder

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Layout:
    """A table's storage layout: file format, options, column order and bucketing."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    alphabetical: bool = False
    bucket_by: str | None = None
    buckets: int = 0


PARQUET = Layout("parquet")
TAB_SEPARATED = Layout(
    "csv",
    {
        "sep": "\t",
        "header": "false",
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    alphabetical=True,
)


def bucketed_orc(key: str, num_buckets: int) -> Layout:
    """Return an ORC layout bucketed by ``key``, so that lookups and joins on it avoid a shuffle."""
    return Layout("orc", bucket_by=key, buckets=num_buckets)


@dataclass(frozen=True)
class CompactionResult:
    """The number of data files before and after a compaction."""

    files_before: int
    files_after: int


@dataclass(frozen=True)
class LookupSpec:
    """The ``columns`` used to look up a table's rows, and whether they form a unique key."""

    columns: tuple[str, ...] = ()
    unique: bool = False


def validate_row_count(name: str, actual: int, expected: int) -> None:
    """Raise ``RuntimeError`` if the ``actual`` row count differs from ``expected``."""
    if actual != expected:
        raise RuntimeError(
            f"the new version of {name} holds {actual} rows after an upload of {expected}"
        )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a catalog table, so that rows written by other sessions are included."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


class Table:
    """A table in a :class:`Warehouse`. Writes resolve columns by name. Only one job may write to it at a time."""

    def __init__(self, spark: SparkSession, name: str, folder: str, layout: Layout):
        self.spark = spark
        self.name = name
        self._folder = folder
        self._layout = layout
        self.schema = spark.table(name).schema

    @property
    def location(self) -> str:
        """The current location of the table's data files."""
        return self._detail("Location")

    def read(self) -> DataFrame:
        """Read all rows."""
        return read_table(self.spark, self.name)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._arranged(rows).write.insertInto(self.name)

    def append_once(self, rows: DataFrame, write_id: str) -> None:
        """Append ``rows`` idempotently, overwriting any partial or complete output with the same ``write_id``."""
        self._write(rows, f"{self.location}/{write_id}")

    def has_write(self, write_id: str) -> bool:
        """Return whether an ``append_once`` write was started with ``write_id``."""
        return files.exists(self.spark, f"{self.location}/{write_id}")

    def rewrite(self, rows: DataFrame, expected: int | None = None) -> None:
        """Atomically overwrite the table with ``rows``, which may be derived from the table itself.

        The table is unchanged if the write is interrupted or the new files do not have the ``expected`` row count.
        """
        old_location = self.location
        new_location = files.next_folder(self.spark, self._folder)
        self._write(rows, new_location)
        if expected is not None:
            written_df = self.spark.read.load(
                new_location, self._layout.format, self.schema, **self._layout.options
            )
            validate_row_count(self.name, written_df.count(), expected)
        files.mark_complete(self.spark, new_location)
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {_quote_literal(new_location)}"
        )
        log.info("%s no longer uses %s", self.name, old_location)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> CompactionResult:
        """Compact the data into files of about ``target_bytes``, or one per bucket. Stop writers gracefully first."""
        df = self.read()
        files_before = len(df.inputFiles())
        target_file_count = max(
            1, math.ceil(files.total_bytes(self.spark, self.location) / target_bytes)
        )
        if files_before > (self._buckets() or target_file_count):
            self.rewrite(df.repartition(target_file_count))
        result = CompactionResult(files_before, len(self.read().inputFiles()))
        log.info(
            "compacted %s from %d to %d files",
            self.name,
            result.files_before,
            result.files_after,
        )
        return result

    def _detail(self, property_name: str) -> str:
        metadata_rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return {row.col_name: row.data_type for row in metadata_rows}[property_name]

    def _buckets(self) -> int:
        return int(self._detail("Num Buckets")) if self._layout.bucket_by else 0

    def _arranged(self, rows: DataFrame) -> DataFrame:
        typed_df = rows.select(
            *[col(column.name).cast(column.dataType) for column in self.schema]
        )
        bucket_key = self._layout.bucket_by
        # Rebalancing keeps the file count per bucket low while letting a skewed bucket be split across tasks.
        return (
            typed_df.hint("rebalance", self._buckets(), bucket_key)
            if bucket_key
            else typed_df
        )

    def _write(self, rows: DataFrame, folder: str) -> None:
        writer = (
            self._arranged(rows)
            .write.format(self._layout.format)
            .options(**self._layout.options)
        )
        if not self._layout.bucket_by:
            writer.save(folder, mode="overwrite")
            return
        # Spark only supports bucketed writes to a table. Use an external one, as dropping it leaves the files in place.
        temp_table = f"{self.name.rpartition('.')[0]}.writing_{uuid.uuid4().hex}"
        try:
            bucketed_writer = writer.bucketBy(self._buckets(), self._layout.bucket_by)
            bucketed_writer.saveAsTable(temp_table, mode="overwrite", path=folder)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")


class Warehouse:
    """A catalog database stored in ``folder``, created if missing. Its default name is derived from the folder path."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.folder = files.qualify_path(spark, resolve_output_folder(spark, folder))
        self.database = (
            database
            or f"playledger_{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} LOCATION {_quote_literal(self.folder)}"
        )

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self._qualified(name))

    def read(self, name: str) -> DataFrame:
        """Read an existing table. A Parquet table missing from the catalog is read directly from its files."""
        if not self.has_table(name) and (
            folder := files.last_complete_folder(self.spark, f"{self.folder}/{name}")
        ):
            return self.spark.read.parquet(folder, recursiveFileLookup=True)
        return read_table(self.spark, self._qualified(name))

    def table(
        self,
        name: str,
        schema: StructType | str,
        layout: Layout = PARQUET,
        reset: bool = False,
    ) -> Table:
        """Get or create a table. With ``reset``, it is dropped and recreated empty.

        A table missing from the catalog, as happens between sessions without a metastore, is re-registered with its
        existing data.
        """
        qualified_name = self._qualified(name)
        folder = f"{self.folder}/{name}"
        if reset:
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        if not self.has_table(name):
            existing_location = (
                None if reset else files.last_complete_folder(self.spark, folder)
            )
            self._create(
                qualified_name,
                schema,
                layout,
                existing_location or files.next_folder(self.spark, folder),
            )
        return Table(self.spark, qualified_name, folder, layout)

    def load(
        self,
        name: str,
        rows: DataFrame,
        expected: int | None = None,
        lookup: LookupSpec = LookupSpec(),
    ) -> DataFrame:
        """Overwrite a table via :meth:`Table.rewrite` and read it back, creating it from ``rows.schema`` if missing.

        Files are not indexed, so ``lookup`` performance depends on the sort order of ``rows``.
        """
        table = self.table(name, rows.schema)
        table.rewrite(rows, expected)
        return table.read()

    def _qualified(self, name: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def _create(
        self,
        qualified_name: str,
        schema: StructType | str,
        layout: Layout,
        location: str,
    ) -> None:
        fields = list(struct_of(schema) if isinstance(schema, str) else schema)
        if layout.alphabetical:
            fields.sort(key=lambda column: column.name)
        columns_ddl = ", ".join(
            f"{_quote_identifier(column.name)} {column.dataType.simpleString()}"
            for column in fields
        )
        options = {**layout.options, "recursiveFileLookup": "true"}
        options_ddl = ", ".join(
            f"{option} {_quote_literal(value)}" for option, value in options.items()
        )
        buckets_ddl = (
            f"CLUSTERED BY ({layout.bucket_by}) INTO {layout.buckets} BUCKETS"
            if layout.bucket_by
            else ""
        )
        files.mark_complete(self.spark, location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({columns_ddl}) USING {layout.format} OPTIONS ({options_ddl}) "
            f"{buckets_ddl} LOCATION {_quote_literal(location)}"
        )
