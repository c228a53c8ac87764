"""Helpers that avoid re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns behind a predicate pushdown barrier, so downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expression, which would parse or score
    every row twice. It cannot push a filter below the generator that produces the filter's input.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    computed_df = df.select(
        *passthrough_cols, *[column.alias(name) for name, column in columns.items()]
    )
    return computed_df.select(*passthrough_cols, inline(array(struct(*columns))))
