"""The loan application topic, backed by Kafka or by a folder that emulates it.

Both implementations yield rows of ``(message_id, msg_key, msg_value, sent_at, received_at)``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, shiftleft, when

from playledger.schemas import INPUT_SCHEMAS, struct_of
from playledger.sources.inputs import stream_files

# A message id packs the Kafka offset into this many low bits and the partition into the high bits.
_OFFSET_BITS = 48
_PRODUCER_CLOCK = 0


class Topic(Protocol):
    """Interface for publishing messages and consuming them as a stream."""

    def publish(self, records: DataFrame) -> None:
        """Append rows of ``(message_id, record_key, record_value)``."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a stream of all messages, starting from the earliest."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files in a folder."""

    folder: str
    files_per_batch: int | None = None

    def publish(self, records: DataFrame) -> None:
        now = current_timestamp()
        messages = records.select("message_id", "record_key", "record_value", now, now)
        messages.toDF(*struct_of(INPUT_SCHEMAS["loan_messages"]).names).write.parquet(
            self.folder, "append"
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return stream_files(
            spark, self.folder, INPUT_SCHEMAS["loan_messages"], self.files_per_batch
        )

    def records(self, spark: SparkSession) -> DataFrame:
        """Read all records published so far."""
        messages = spark.read.schema(INPUT_SCHEMAS["loan_messages"]).parquet(
            self.folder
        )
        return messages.select("message_id", "msg_key", "msg_value").toDF(
            "message_id", "record_key", "record_value"
        )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema.

    A Kafka record has only one timestamp. If the producer set it, ``received_at`` is the processing time.
    """
    is_create_time = col("timestampType") == _PRODUCER_CLOCK
    return kafka_df.select(
        (
            shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col("offset")
        ).alias("message_id"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        when(is_create_time, col("timestamp")).alias("sent_at"),
        when(is_create_time, current_timestamp())
        .otherwise(col("timestamp"))
        .alias("received_at"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, records: DataFrame) -> None:
        writer = (
            records.select("record_key", "record_value")
            .toDF("key", "value")
            .write.format("kafka")
        )
        writer.options(
            **{
                "kafka.bootstrap.servers": self.servers,
                "topic": self.name,
                **self.options,
            }
        ).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return from_kafka_rows(
            spark.readStream.format("kafka")
            .options(**{**options, **self.options})
            .load()
        )
