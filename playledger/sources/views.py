"""Run SQL against DataFrames registered as temporary views."""

import threading
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_TEMP_VIEW_LOCK = threading.Lock()


def run_sql_with_views(
    spark: SparkSession,
    sql: str,
    args: Mapping[str, Any] | None = None,
    **views: DataFrame
) -> DataFrame:
    """Run ``sql`` with each DataFrame registered under its keyword and ``args`` bound to the ``:name`` parameters.

    The views exist only for this statement; any temporary views they shadow are restored afterwards.
    """
    catalog = spark.catalog
    with _TEMP_VIEW_LOCK:
        existing_names = [
            name
            for name in views
            if catalog.tableExists(name) and catalog.getTable(name).isTemporary
        ]
        shadowed_views = {name: spark.table(name) for name in existing_names}
        try:
            for name, df in views.items():
                catalog.dropTempView(name)
                df.createTempView(name)
            return spark.sql(sql, args=dict(args or {}))
        finally:
            for name in views:
                catalog.dropTempView(name)
            for name, df in shadowed_views.items():
                df.createTempView(name)
