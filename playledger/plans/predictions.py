"""Backfill and reconciliation of the delimited and ORC prediction tables."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from playledger.functions.times import utc_midnight
from playledger.operators.loans.scoring import PREDICTION_SCHEMA
from playledger.sources.warehouse import TAB_SEPARATED, Table, Warehouse, bucketed_orc
from playledger.streaming.loans import MEMBER_BUCKETS
from playledger.workspace import run_concurrently

LAYOUTS = {"delimited": TAB_SEPARATED, "orc": bucketed_orc("member_id", MEMBER_BUCKETS)}


def rebuild_tables(
    warehouse: Warehouse, predictions: DataFrame, cutoffs: Sequence[str] = ()
) -> dict[str, Table]:
    """Reset each layout's table and backfill it from ``predictions``, which must also include ``applied_at``.

    The dates in ``cutoffs`` split the backfill into batches to limit append size; null dates go in the last batch.
    """
    cutoff_flags = [
        ~(col("applied_at") < utc_midnight(cutoff)).eqNullSafe(True)
        for cutoff in cutoffs
    ]
    batch_index_col = sum((flag.cast("int") for flag in cutoff_flags), lit(0))

    def rebuild_table(layout: str) -> Table:
        for batch_index in range(len(cutoffs) + 1):
            table = warehouse.table(
                f"predictions_{layout}",
                PREDICTION_SCHEMA,
                LAYOUTS[layout],
                reset=batch_index == 0,
            )
            table.append(predictions.filter(batch_index_col == batch_index))
        return table

    return dict(
        zip(
            LAYOUTS,
            run_concurrently(
                warehouse.spark, [partial(rebuild_table, layout) for layout in LAYOUTS]
            ),
        )
    )


def compute_member_totals(tables: Mapping[str, Table]) -> DataFrame:
    """Aggregate each table by member for reconciliation across layouts."""
    totals = [
        table.read()
        .groupBy(lit(layout).alias("layout"), "member_id")
        .agg(
            count("*").alias("predictions"),
            F.sum("funded_amnt").alias("funded_total"),
            F.sum("annual_inc").alias("income_total"),
            F.max("data").alias("best_score"),
        )
        for layout, table in tables.items()
    ]
    return reduce(DataFrame.union, totals)
