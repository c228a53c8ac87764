"""Helpers for checkpointing to shared storage and reading the cluster settings used to size jobs."""

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OUTPUT_SETTING = "spark.playledger.output.dir"

T = TypeVar("T")


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint root shared by all executors. Only local mode may fall back to a temporary folder."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if context.getCheckpointDir() is None:
        if not root and not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="playledger-"))
    return root or context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, requested: str | None = None) -> str:
    """Return ``requested``, or a new path under ``spark.playledger.output.dir`` (default: the shared root)."""
    if requested:
        return requested
    folder = f"{spark.conf.get(OUTPUT_SETTING, None) or get_shared_root(spark)}/output-{uuid.uuid4().hex}"
    log.info("no output folder was named, so this job writes to %s", folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so it survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df``, collecting its row count (``rows``) and the given aggregates in the same pass."""
    observation = Observation()
    metric_columns = [
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    ]
    materialized_df = materialize(df.observe(observation, *metric_columns))
    return materialized_df, observation.get


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that is compute-heavy relative to its input size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_size_setting_bytes(spark: SparkSession, name: str) -> int:
    """Parse a session size setting, such as ``64m``, into bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    get_shared_root(spark)
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
