"""Mix sources to target weights by systematic sampling, with DataFrame operations only.

Within a source, documents are sorted by size and a cumulative sum of their expected copy counts gives each an interval.
After one random offset is added, a document is emitted once for each integer in its interval. Every document's expected
copy count is thus rounded up or down, and because adjacent documents have similar sizes, the source deviates from its
target by less than the size of its largest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    md5,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    zeroifnull,
)

from playledger.llm.frames import deterministic_uniform, unwrap_row, wrap_row
from playledger.llm.words import WORD_PATTERN
from playledger.operators.ordering import assign_row_numbers, with_preceding_aggregates
from playledger.operators.skew import join_dimension, salted_join
from playledger.workspace import materialize, materialize_with_metrics

Weights = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``, with one row per source."""

# Fixed-point scale for expected copy counts, so that sums are exact in any order.
_COPY_SCALE = 2**40


def fixed_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    cases = [
        when(col("source").eqNullSafe(lit(name)), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def repeating_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted by code point, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered, _ = assign_row_numbers(
            sources, [col("source").asc_nulls_last()], "turn"
        )
        return numbered.withColumn(
            "weight", lit([*map(float, cycle)])[col("turn") % len(cycle)]
        ).drop("turn")

    return add_weights


def _allocate_targets(sources: DataFrame, share: float, max_copies: float) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources until none exceeds its limit."""
    sources, metrics = materialize_with_metrics(sources, size=F.sum("source_size"))
    budget = share * (metrics["size"] or 0)
    limit = col("source_size") * float(max_copies)
    weight = col("weight")
    scale, prev_capped_count = 0.0, None
    while True:
        is_capped = limit <= weight * scale
        capped_count, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, col("source_size"))),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(limit, weight * scale))
        scale = max(scale, (budget - max_copies * (capped_size or 0)) / uncapped_weight)
        prev_capped_count = capped_count


def _sample_copies(
    df: DataFrame, weights: Weights, share: float, max_copies: float, seed: int
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to a DataFrame of ``id``, ``digest``, ``source`` and ``size``."""
    if share < 0 or max_copies < 0:
        raise ValueError("the share and the limit on copies cannot be negative")
    # JSON encoding makes the null source a valid join key. The partition id lets range partitioning split identical rows.
    stratum = to_json(array("source")).alias("stratum")
    df = materialize(df.select("*", stratum, spark_partition_id().alias("origin")))
    sources = df.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _allocate_targets(weights(sources), share, max_copies).select(
        stratum, "source_size", "target"
    )

    rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
    with_expected = join_dimension(df, targets, "stratum").withColumns(
        {
            "expected": (rate * _COPY_SCALE).cast("decimal(20, 0)"),
            "shuffled": deterministic_uniform("id", lit(seed)),
        }
    )
    sort_cols = ["size", "shuffled", "digest", "origin"]
    cumulative = with_preceding_aggregates(
        with_expected, "stratum", sort_cols, sums={"before": col("expected")}
    )
    start = (
        col("before") + floor(deterministic_uniform("stratum", lit(seed)) * _COPY_SCALE)
    ) % _COPY_SCALE
    copies = call_function("div", start + col("expected"), lit(_COPY_SCALE))
    return cumulative.select(
        "id",
        "digest",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def _select_document_sizes(
    docs: DataFrame, key: str, source: str, text: str, digest: Column
) -> DataFrame:
    word_count = zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")
    return docs.select(key, digest, source, word_count).toDF(
        "id", "digest", "source", "size"
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: float = 2,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return each document's ``key``, ``source``, ``size`` in words, ``source_size``, source ``target`` and ``copies``.

    A budget of ``share`` times the total word count is allocated to sources by ``weights``. Each target is capped at
    ``max_copies`` times the source's size, and the excess is redistributed to the other sources by weight. The same
    ``seed`` gives the same plan on any cluster.

    Null is treated as a separate source. Text that is null or has no words has size 0 and gets no copies. Every row is
    a document, including duplicates and rows with null keys. Documents of equal size are ordered by a hash of their keys.
    """
    plan = _sample_copies(
        _select_document_sizes(docs, key, source, text, lit("")),
        weights,
        share,
        max_copies,
        seed,
    )
    return plan.drop("digest").withColumnsRenamed({"id": key, "source": source})


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: float = 2,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Replicate each row by its :func:`plan_mix` copy count. Sampling runs on digests, so text is shuffled only once."""
    digest = md5(to_json(struct("*")))
    plan = _sample_copies(
        _select_document_sizes(docs, key, source, text, digest),
        weights,
        share,
        max_copies,
        seed,
    )
    sampled = materialize(plan.filter("copies > 0").select("digest", "copies"))
    distinct_docs = wrap_row(docs, digest=digest).dropDuplicates(["digest"])
    replicated = salted_join(sampled, distinct_docs, "digest").select(
        "row", explode(sequence(lit(1), "copies"))
    )
    return unwrap_row(replicated)
