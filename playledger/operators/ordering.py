"""Row numbers and running aggregates that avoid sending a whole table or a skewed group through a single task.

Rows are range-partitioned and materialized, which fixes the partition boundaries. Each partition is then processed
independently, and only its aggregates are carried over to later partitions.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    greatest,
    monotonically_increasing_id,
    shiftright,
    when,
    zeroifnull,
)

from playledger.workspace import materialize, materialize_with_metrics

# monotonically_increasing_id() stores the row's offset in its partition in these low bits and the partition ID above.
_POSITION_BITS = 33


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    sorted_df = df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    return sorted_df.select(
        *df.columns,
        shiftright("_id", _POSITION_BITS).cast("int").alias("_range"),
        col("_id").bitwiseAND(2**_POSITION_BITS - 1).alias("_offset"),
    )


def assign_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers from ``start`` as column ``name``. Return the DataFrame and its row count."""
    partitioned_df = materialize(_range_partition(df, order_by))
    row_counts = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    range_start = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col("_range")
    ]
    return partitioned_df.select(
        *df.columns, (range_start + col("_offset")).alias(name)
    ), sum(row_counts.values())


def with_preceding_aggregates(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named sums and maxima over the preceding rows with the same non-null ``key``.

    ``order_by`` must be unique within each key. With no preceding values, a sum is 0 and a maximum is null. To get the
    previous row, as with ``lag``, take the maximum of a struct that starts with the ``order_by`` columns.
    """
    sums, maxima = sums or {}, maxima or {}
    exprs = {**sums, **maxima}
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    partitioned_df, metrics = materialize_with_metrics(
        _range_partition(df, [key, *order_by]),
        leading_keys=collect_set(when(col("_offset") == 0, col(key))),
    )

    # Only a partition's first key can continue from an earlier partition, so this has at most two rows per partition.
    carry_window = (
        Window.partitionBy(key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        partitioned_df.filter(col(key).isin(metrics["leading_keys"]))
        .groupBy(key, "_range")
        .agg(*[agg_funcs[name](expr).alias(name) for name, expr in exprs.items()])
        .select(
            key,
            "_range",
            *[
                agg_funcs[name](name).over(carry_window).alias(f"_{name}")
                for name in exprs
            ],
        )
    )

    window = (
        Window.partitionBy(key, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_df = partitioned_df.withColumns(
        {name: agg_funcs[name](expr).over(window) for name, expr in exprs.items()}
    )
    return partial_df.join(broadcast(carry_df), [key, "_range"], "left").select(
        *df.columns,
        *[(zeroifnull(name) + zeroifnull(f"_{name}")).alias(name) for name in sums],
        *[greatest(name, f"_{name}").alias(name) for name in maxima],
    )
