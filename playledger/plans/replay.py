"""Storage of scoring service results and retry of failed calls."""

import hashlib
import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from playledger.operators.loans.scoring import (
    PREDICTION_SCHEMA,
    to_prediction_records,
    send_requests,
)
from playledger.operators.rejects import filter_accepted, filter_rejected
from playledger.sources import files
from playledger.sources.remote import Service
from playledger.sources.warehouse import Table, Warehouse
from playledger.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)

SERVICE_TABLE = "service_predictions"

_CALL_SCHEMA = "application_id BIGINT, request STRING, attempts INT"
_REJECT_SCHEMA = (
    f"{_CALL_SCHEMA}, member_id INT, annual_inc INT, funded_amnt INT, reason STRING"
)


class CallTables(NamedTuple):
    """The prediction and reject tables. Every application is in one of the two.

    Rejects with a non-null ``request`` are failed calls; the rest were never sent.
    """

    predictions: Table
    rejects: Table

    @classmethod
    def open(cls, warehouse: Warehouse, name: str = SERVICE_TABLE) -> "CallTables":
        """Open the ``{name}`` and ``{name}_rejects`` tables, creating them if they do not exist."""
        return cls(
            warehouse.table(name, f"{_CALL_SCHEMA}, {PREDICTION_SCHEMA}"),
            warehouse.table(f"{name}_rejects", _REJECT_SCHEMA),
        )

    def failures_of(self, records: DataFrame) -> DataFrame:
        """Return the ``records`` that have an error, projected to the reject table's schema."""
        return filter_rejected(
            records, *[name for name in self.rejects.schema.names if name != "reason"]
        )


def _to_call_records(scored: DataFrame) -> DataFrame:
    return to_prediction_records(scored, "application_id", "request", "attempts")


def store_initial_calls(scored: DataFrame, tables: CallTables) -> None:
    """Overwrite both tables with the results of scoring an archive through a service."""
    records = materialize(
        _to_call_records(
            scored.withColumn("attempts", isnotnull("request").cast("int"))
        )
    )
    rows_by_table = {
        tables.predictions: filter_accepted(records),
        tables.rejects: tables.failures_of(records),
    }
    run_concurrently(
        records.sparkSession,
        [partial(table.rewrite, rows) for table, rows in rows_by_table.items()],
    )


def replay_failed_calls(tables: CallTables, service: Service) -> None:
    """Retry each failed call once, moving applications with a valid response from rejects to predictions.

    Before either table changes, responses are saved to a write-ahead journal next to the current reject table version.
    If a replay is interrupted after that, the next one resumes from the journal, so no rows are lost or duplicated.
    """
    spark = tables.rejects.spark
    existing_rejects = tables.rejects.read()
    failed_calls = existing_rejects.filter(isnotnull("request"))
    journal_path = f"{tables.rejects.location}.replies"
    if failed_calls.isEmpty():
        return
    retries = failed_calls.withColumns(
        {"attempts": col("attempts") + 1, "error": lit(None).cast("string")}
    )
    records = _to_call_records(send_requests(retries, service))
    if not files.last_complete_folder(spark, journal_path):
        records.write.parquet(version_path := files.next_folder(spark, journal_path))
        files.mark_complete(spark, version_path)
    records = spark.read.schema(records.schema).parquet(
        files.require_latest_version(spark, journal_path)
    )
    tables.predictions.append_once(
        filter_accepted(records),
        f"replay-{hashlib.sha256(journal_path.encode()).hexdigest()[:16]}",
    )
    tables.rejects.rewrite(
        existing_rejects.filter(isnull("request")).unionByName(
            tables.failures_of(records)
        )
    )
    log.info(
        "of %d calls sent again, %d failed",
        *records.agg(count("*"), count("error")).first(),
    )


def get_call_outcomes(tables: CallTables) -> DataFrame:
    """Label each application ``scored`` (first try), ``recovered`` (on retry), ``failed`` (so far) or ``rejected``."""
    prediction_outcome = when(col("attempts") == 1, "scored").otherwise("recovered")
    reject_outcome = when(isnull("request"), "rejected").otherwise("failed")
    predictions = tables.predictions.read().withColumn("outcome", prediction_outcome)
    rejects = tables.rejects.read().select(
        "application_id", "attempts", reject_outcome.alias("outcome")
    )
    outcomes = predictions.unionByName(rejects, allowMissingColumns=True)
    return outcomes.select("application_id", "outcome", "attempts", "member_id", "data")
