"""A merge-on-read Parquet table that supports upserts and exposes one current row per key.

Each upsert appends its rows as a new part, and readers take each key's row from the latest part that contains it.
When parts accumulate, the small recent ones are compacted, so write cost scales with batch size rather than table
size. Parts are immutable and writes are atomic: an interrupted write is either fully visible or not visible at all.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from playledger.operators.ranking import last_per_group
from playledger.schemas import struct_of
from playledger.sources import files
from playledger.workspace import materialize_with_metrics

MAX_PARTS = 16

_BUCKET = "key_bucket"


class _Part(NamedTuple):
    """A folder named ``NUMBER-FIRSTxBUCKETS-WRITE_ID`` that covers part numbers ``first`` through ``NUMBER``."""

    first: int
    buckets: int
    write_id: str
    path: str


class KeyedTable:
    """A table stored in ``folder``, whose ``key`` columns must be non-null.

    If ``bucket_rows`` is set, larger parts are hash-partitioned by key into buckets of up to roughly that many rows,
    so :meth:`lookup` can prune the buckets it does not need. Only one writer is supported at a time. Other jobs see a
    snapshot of the table as of when they opened it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str],
        max_parts: int = MAX_PARTS,
        bucket_rows: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self._max_parts = max_parts
        self._bucket_rows = bucket_rows
        self.schema = (
            struct_of(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._parts: list[_Part] = []
        for part_number, path in reversed(files.list_numbered_folders(spark, folder)):
            if (
                not self._parts or part_number < self._parts[0].first
            ) and files.is_complete(spark, path):
                _, part_spec, write_id = path.rpartition("/")[2].split("-", 2)
                first_part, _, num_buckets = part_spec.partition("x")
                self._parts.insert(
                    0, _Part(int(first_part), int(num_buckets or 1), write_id, path)
                )

    def is_new(self) -> bool:
        """Return whether the table has no committed writes."""
        return not self._parts

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current rows. A retried batch passes its write ID as ``before`` to exclude its own earlier write."""
        return self._current(
            [self._scan(part.path) for part in self._parts if part.write_id != before]
        )

    def lookup(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Like :meth:`read`, but only for the keys in ``keys_df``. Collects at most one ID per bucket to the driver."""
        parts = [part for part in self._parts if part.write_id != before]
        max_buckets = max((part.buckets for part in parts), default=1)
        bucket_ids = (
            [
                bucket_id
                for (bucket_id,) in keys_df.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
            if max_buckets > 1
            else []
        )
        part_dfs = []
        for part in parts:
            # Bucket counts are powers of two, so a key's bucket under the largest count gives its bucket in every part.
            bucket_paths = {
                f"{part.path}/{_BUCKET}={bucket_id % part.buckets}"
                for bucket_id in bucket_ids
            }
            paths = (
                [part.path]
                if part.buckets == 1
                else [path for path in bucket_paths if files.exists(self.spark, path)]
            )
            if paths:
                part_dfs.append(self._scan(*paths))
        return (
            self._current(part_dfs)
            .join(keys_df.select(*self.key), self.key, "semi")
            .select(*self.schema.names)
        )

    def upsert(self, rows: DataFrame, write_id: str) -> None:
        """Insert or replace ``rows``, which must have unique keys. Repeating the last ``write_id`` is a no-op."""
        if self._parts and self._parts[-1].write_id == write_id:
            return
        if len(self._parts) >= max(self._max_parts, 2):
            self._merge_recent()
        self._parts.append(self._write(rows, write_id))

    def retired_folders(self) -> list[str]:
        """List superseded and incomplete parts, which are safe to delete once no reader uses an older snapshot."""
        active_paths = [part.path for part in self._parts]
        all_paths = [
            path for _, path in files.list_numbered_folders(self.spark, self.folder)
        ]
        return (
            [
                path
                for path in all_paths[: all_paths.index(active_paths[-1])]
                if path not in active_paths
            ]
            if active_paths
            else []
        )

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(
            xxhash64(
                *[col(name).cast(self.schema[name].dataType) for name in self.key]
            ),
            lit(num_buckets),
        )

    def _current(self, part_dfs: Sequence[DataFrame]) -> DataFrame:
        if not part_dfs:
            return self._typed(
                self.spark.range(0).select(
                    *[lit(None).alias(name) for name in self.schema.names]
                )
            )
        base_df, *update_dfs = part_dfs
        if not update_dfs:
            return base_df
        numbered_dfs = [
            df.withColumn("_part", lit(i)) for i, df in enumerate(update_dfs)
        ]
        all_updates_df = reduce(DataFrame.union, numbered_dfs)
        latest_df = (
            last_per_group(all_updates_df, self.key, ["_part"])
            if len(update_dfs) > 1
            else all_updates_df
        )
        return (
            base_df.join(all_updates_df, self.key, "anti")
            .unionByName(latest_df.drop("_part"))
            .select(*self.schema.names)
        )

    def _merge_recent(self) -> None:
        """Compact from the oldest part no larger than all later parts combined, falling back to the last two parts."""
        sizes = [files.total_bytes(self.spark, part.path) for part in self._parts]
        start = next(
            (i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        compacted_df = self._current(
            [self._scan(part.path) for part in self._parts[start:]]
        ).hint("rebalance")
        self._parts[start:] = [
            self._write(compacted_df, "merged", self._parts[start].first)
        ]

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *[col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _write(
        self, rows: DataFrame, write_id: str, first_part: int | None = None
    ) -> _Part:
        path_prefix = files.next_folder(self.spark, self.folder)
        first_part = first_part or int(path_prefix.rpartition("/")[2])
        rows, num_buckets = self._typed(rows), 1
        if self._bucket_rows:
            rows, metrics = materialize_with_metrics(rows)
            num_buckets = (
                1 << (max(metrics["rows"] - 1, 0) // self._bucket_rows).bit_length()
            )
        part = _Part(
            first_part,
            num_buckets,
            write_id,
            f"{path_prefix}-{first_part}x{num_buckets}-{write_id}",
        )
        if num_buckets == 1:
            rows.write.parquet(part.path)
        else:
            bucketed_df = rows.withColumn(
                _BUCKET, self._bucket(num_buckets)
            ).repartition(_BUCKET)
            bucketed_df.write.partitionBy(_BUCKET).parquet(part.path)
        files.mark_complete(self.spark, part.path)
        return part
