"""Helpers for writing streaming micro-batches to idempotent sinks."""

import threading
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, first, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playledger.operators.rejects import filter_accepted, filter_rejected
from playledger.sources import files
from playledger.sources.keyed_table import KeyedTable
from playledger.sources.warehouse import PARQUET, Layout, Table, Warehouse
from playledger.workspace import run_concurrently, materialize_with_metrics

# Default trigger interval. An interval of None processes all available input and then stops.
DEFAULT_INTERVAL = "2 seconds"

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()

_REJECTED_MESSAGE_SCHEMA = "message_id BIGINT, msg_value STRING, reason STRING"


@dataclass(frozen=True)
class MicroBatch:
    """The materialized ``rows`` of a micro-batch, with their observed metrics in ``seen``.

    The ``write_id`` is unique per batch and stays the same when the batch is replayed after a restart.
    """

    rows: DataFrame
    write_id: str
    seen: Mapping[str, Any]


@dataclass(frozen=True)
class StreamingJob:
    """A job's running queries, and a ``read`` callable that returns their output so far."""

    queries: tuple[StreamingQuery, ...]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the output. If any query fails, stop the job and raise."""
        try:
            while not all(
                [query.awaitTermination(timeout=1) for query in self.queries]
            ):
                continue
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop all queries. A restarted job resumes from its checkpoints."""
        for query in self.queries:
            query.stop()


def deduplicate_by_aggregation(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per ``key``, in the micro-batch where it first appears. For use with :func:`start_foreach_batch`.

    Partial aggregation removes duplicates within each task before the shuffle.
    """
    payload = struct(*[name for name in stream.columns if name != key])
    timestamped_df = stream.select(
        key, payload.alias("row"), current_timestamp().alias("batch_time")
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    aggregated_df = timestamped_df.groupBy(key).agg(
        first("row").alias("row"), is_new.alias("is_new")
    )
    return aggregated_df.filter("is_new").select(key, "row.*")


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` where a downstream aggregation or file sink rules out :func:`deduplicate_by_aggregation`.

    Spark shuffles all rows for a key to the task that holds its state. Each Arrow batch is deduplicated locally first,
    so a heavily duplicated message does not cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(pc.index_in(batch[key].unique(), batch[key]))
            for batch in batches
        )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with ``checkpoint`` as its checkpoint location.

    These streams keep state for every message or account, which outgrows the heap, so they use RocksDB unless the
    session configures another state store. A query copies the config on start, so it can be unset afterwards.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _QUERY_START_LOCK:
        missing_keys = [
            key for key in _ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
        ]
        try:
            for key in missing_keys:
                spark.conf.set(key, _ROCKSDB_STATE_CONFIG[key])
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )
        finally:
            for key in missing_keys:
                spark.conf.unset(key)


def append_files(stream: DataFrame, folder: str, interval: str | None) -> StreamingJob:
    """Append a stream to Parquet files in ``folder``. The file sink's metadata log ensures exactly-once output."""
    spark = stream.sparkSession
    writer = stream.writeStream.format("parquet").option("path", folder)
    query = _start_query(spark, writer, f"{folder}_progress", interval)
    return StreamingJob(
        (query,), lambda: spark.read.schema(stream.schema).parquet(folder)
    )


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[MicroBatch], None],
    checkpoint: str,
    interval: str | None,
    **metrics: Column,
) -> StreamingQuery:
    """Start a query that computes ``metrics`` and calls ``write_batch`` for each micro-batch with new or updated rows.

    Each batch is materialized first, because the stream's state is only committed once the batch is fully computed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_df, observed_metrics = materialize_with_metrics(batch_df, **metrics)
        if observed_metrics["rows"]:
            write_batch(
                MicroBatch(batch_df, f"{query_id}-{batch_id}", observed_metrics)
            )

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(stream.sparkSession, writer, checkpoint, interval)


def upsert_aggregate(
    aggregated_df: DataFrame, key_columns: list[str], folder: str, interval: str | None
) -> StreamingJob:
    """Upsert the changed rows of a streaming aggregation into a keyed table in ``folder``."""
    table = KeyedTable(
        aggregated_df.sparkSession, f"{folder}/table", aggregated_df.schema, key_columns
    )

    def write_batch(batch: MicroBatch) -> None:
        table.upsert(batch.rows, batch.write_id)

    query = start_foreach_batch(
        aggregated_df, write_batch, f"{folder}/progress", interval
    )
    return StreamingJob((query,), table.read)


@dataclass(frozen=True)
class Destination:
    """The table that a stream appends to; rejected messages go to ``TABLE_rejects``.

    With ``reset``, both tables are recreated empty and the stream starts from a new checkpoint. ``after_batch`` is
    called with each batch's write id once its rows are written.
    """

    warehouse: Warehouse
    table: str = "predictions"
    reset: bool = False
    after_batch: Callable[[str], None] | None = None

    def rejects(self) -> DataFrame:
        """Read the messages rejected so far, with their rejection reasons."""
        return self.warehouse.read(f"{self.table}_rejects")


def append_with_rejects(
    validated_df: DataFrame,
    destination: Destination,
    schema: str,
    layout: Layout = PARQUET,
    interval: str | None = DEFAULT_INTERVAL,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingJob:
    """Append each message exactly once to the destination table, or to the rejects table if it has an ``error``.

    ``transform_batch`` is applied to each batch's accepted rows, for operations that a streaming plan does not support.
    """
    spark = validated_df.sparkSession
    warehouse = destination.warehouse
    table_name = destination.table
    table = warehouse.table(table_name, schema, layout, destination.reset)
    rejects_table = warehouse.table(
        f"{table_name}_rejects", _REJECTED_MESSAGE_SCHEMA, reset=destination.reset
    )

    checkpoint_root = f"{warehouse.folder}/{table_name}_progress"
    checkpoint = (
        None
        if destination.reset
        else files.last_complete_folder(spark, checkpoint_root)
    )
    checkpoint = checkpoint or files.next_folder(spark, checkpoint_root)
    files.mark_complete(spark, checkpoint)

    def append_rows(
        target: Table, df: DataFrame, row_count: int, write_id: str
    ) -> None:
        # Write empty output only to overwrite an earlier attempt at this batch, whose service calls may have had other results.
        if row_count or target.has_write(write_id):
            target.append_once(df, write_id)

    def write_batch(batch: MicroBatch) -> None:
        rejected_count = batch.seen["refused"]
        write_accepted = partial(
            append_rows,
            table,
            transform_batch(filter_accepted(batch.rows)),
            batch.seen["rows"] - rejected_count,
            batch.write_id,
        )
        write_rejected = partial(
            append_rows,
            rejects_table,
            filter_rejected(batch.rows, "message_id", "msg_value"),
            rejected_count,
            batch.write_id,
        )
        run_concurrently(spark, [write_accepted, write_rejected])
        if destination.after_batch:
            destination.after_batch(batch.write_id)

    return StreamingJob(
        (
            start_foreach_batch(
                validated_df, write_batch, checkpoint, interval, refused=count("error")
            ),
        ),
        table.read,
    )
