"""Iterative graph algorithms over ``(src, dst)`` edges. Each iteration is materialized in the shared directory."""

import itertools
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from playledger.operators.skew import (
    HotKeys,
    join_dimension,
    can_broadcast,
    materialize_with_size,
)
from playledger.workspace import (
    materialize,
    materialize_with_metrics,
    get_size_setting_bytes,
    get_task_count,
)

LINKS_PER_TASK = 1_000_000

_MAX_PARTS = 12


def _get_num_partitions(
    edges: DataFrame, num_edges: int, links_per_task: int = LINKS_PER_TASK
) -> int:
    return max(
        edges.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_edges / links_per_task),
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition, mapping each node to the lowest-hash (``lot``) node in its local component."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(edges["low"].chunks + edges["high"].chunks)
    nodes = endpoints.field("node").dictionary_encode()
    hashes = np.empty(len(nodes.dictionary), np.int64)
    hashes[nodes.indices.to_numpy()] = endpoints.field("lot").to_numpy()
    hash_order = np.argsort(hashes)
    left, right = np.argsort(hash_order)[nodes.indices.to_numpy()].reshape(2, -1)

    parent = np.arange(len(hashes))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    yield pa.record_batch(
        {
            "node": nodes.dictionary.take(hash_order),
            "root": nodes.dictionary.take(hash_order[parent]),
        }
    )


def _merge_local_components(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Collect each node's local roots, at most one per partition.

    Range partitioning avoids skew by splitting the edges of high-degree nodes across partitions.
    """
    endpoints = [
        struct(xxhash64(name, lit(seed)).alias("lot"), col(name).alias("node"))
        for name in ("src", "dst")
    ]
    node_type = edges.schema["src"].dataType.simpleString()
    return (
        edges.select(greatest(*endpoints).alias("high"), least(*endpoints).alias("low"))
        .repartitionByRange(num_partitions, "high.lot", "low.lot")
        .mapInArrow(_find_local_roots, f"node {node_type}, root {node_type}")
        .groupBy("node")
        .agg(collect_set("root").alias("roots"))
        .select("node", "roots", array_min("roots").alias("root"))
    )


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest member) and ``component_size``, ignoring direction.

    Uses randomized graph contraction: each task contracts its local components into the node with the lowest hash.
    A node with several local roots adds edges between them, which form a smaller graph for the next pass. The expected
    size shrinks by a constant factor, so even a long chain needs only O(log n) passes.
    """
    edges, metrics = materialize_with_metrics(edges.select("src", "dst"))
    num_partitions = _get_num_partitions(edges, metrics["rows"], links_per_task)
    root_mappings = []
    while num_partitions:
        merged, metrics = materialize_with_metrics(
            _merge_local_components(edges, num_partitions, len(root_mappings)),
            open_links=F.sum(size("roots") - 1),
        )
        root_mappings.append(merged.select("node", "root"))
        edges = merged.select(
            explode("roots").alias("src"), col("root").alias("dst")
        ).filter("src != dst")
        num_partitions = math.ceil((metrics["open_links"] or 0) / links_per_task)

    components = root_mappings.pop()
    for mapping in reversed(root_mappings):
        resolved = join_dimension(
            mapping, components.toDF("root", "final_root"), "root", "left"
        )
        components = resolved.select(
            "node", coalesce("final_root", "root").alias("root")
        )
    summary = components.groupBy("root").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return join_dimension(components, summary, "root").select(
        "node", "component", "component_size"
    )


def _choose_labels(messages: DataFrame, by_majority: bool) -> DataFrame:
    votes = messages.groupBy(col("dst").alias("node"), "label").agg(
        count_distinct("src").alias("support")
    )
    sort_key = struct(
        (-col("support") if by_majority else lit(0)).alias("order"), "label", "support"
    )
    return (
        votes.groupBy("node")
        .agg(F.min(sort_key).alias("best"))
        .select("node", "best.label", "best.support")
    )


def _build_adjacency_lists(
    edges: DataFrame,
    hot_keys: HotKeys,
    target_column: str,
    num_partitions: int,
    *extra_columns: str,
) -> DataFrame:
    """Cache each source node's ``targets``, partitioned and sorted by the join keys. Hot keys span several rows."""
    return (
        hot_keys.split(edges)
        .repartition(num_partitions, *hot_keys.join_columns)
        .groupBy(*hot_keys.join_columns, *extra_columns)
        .agg(collect_list(target_column).alias("targets"))
        .sortWithinPartitions(*hot_keys.join_columns)
        .persist()
    )


def _union_parts(parts: list[tuple[DataFrame, int]]) -> DataFrame:
    return reduce(DataFrame.union, [df for df, _ in parts])


def _append_level(
    parts: list[tuple[DataFrame, int]], level: DataFrame, size_bytes: int
) -> list[tuple[DataFrame, int]]:
    """Append a BFS level to the materialized parts. Above ``_MAX_PARTS``, compact the smallest to keep plans short."""
    parts = sorted([*parts, (level, size_bytes)], key=lambda part: -part[1])
    if len(parts) <= _MAX_PARTS:
        return parts
    large_parts = parts[: _MAX_PARTS // 2]
    small_parts = parts[_MAX_PARTS // 2 :]
    num_partitions = (
        sum(part_bytes for _, part_bytes in small_parts)
        // get_size_setting_bytes(
            level.sparkSession, "spark.sql.files.maxPartitionBytes"
        )
        + 1
    )
    return [
        *large_parts,
        materialize_with_size(_union_parts(small_parts).coalesce(num_partitions)),
    ]


def propagate_labels(
    edges: DataFrame, seeds: DataFrame, by_majority: bool
) -> DataFrame:
    """Propagate labels from ``seeds`` (``node``, ``label``) to all reachable nodes by breadth-first search.

    A node takes the smallest label sent from the previous level; with ``by_majority``, the most frequent one, with
    ties broken by smaller label. Returns every reached ``node`` with its ``label``, that label's ``support`` and its
    ``hops``. Edges are materialized once and cached sorted by join key, so a hop shuffles only its frontier and messages.
    """
    initial_labels = seeds.select(
        "node", "label", lit(0).cast("bigint").alias("support"), lit(0).alias("hops")
    )
    frontier, size_bytes = materialize_with_size(initial_labels)
    edges, metrics = materialize_with_metrics(edges.select("src", "dst"))
    hot_keys, visited_parts = HotKeys(edges, "src"), [(frontier, size_bytes)]
    adjacency = _build_adjacency_lists(
        edges, hot_keys, "dst", _get_num_partitions(edges, metrics["rows"])
    )
    try:
        for hops in itertools.count(1):
            if not size_bytes:
                return _union_parts(visited_parts)
            sources = hot_keys.replicate(
                frontier.select(col("node").alias("src"), "label")
            )
            sources = sources.hint(
                "broadcast" if can_broadcast(frontier, size_bytes) else "merge"
            )
            messages = adjacency.join(sources, hot_keys.join_columns).select(
                "src", "label", explode("targets").alias("dst")
            )
            labelled = _choose_labels(messages, by_majority).withColumn(
                "hops", lit(hops)
            )
            visited = _union_parts(visited_parts).select("node")
            visited = visited.hint(
                "broadcast"
                if can_broadcast(
                    visited, sum(part_bytes for _, part_bytes in visited_parts)
                )
                else "merge"
            )
            frontier, size_bytes = materialize_with_size(
                labelled.join(visited, "node", "anti")
            )
            visited_parts = _append_level(visited_parts, frontier, size_bytes)
    finally:
        adjacency.unpersist()


def _index_nodes(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct nodes with their degrees and an integer ``id`` for cheaper joins, plus the node count."""
    endpoints = edges.selectExpr("stack(2, src, 1, 0, dst, 0, 1) AS (node, sent, got)")
    degrees = (
        endpoints.union(nodes.select("node", lit(0), lit(0)))
        .groupBy("node")
        .agg(F.sum("sent").alias("out_degree"), F.sum("got").alias("in_degree"))
    )
    # Sort so that a retried task generates the same ids.
    indexed, metrics = materialize_with_metrics(
        degrees.sortWithinPartitions("node").withColumn(
            "id", monotonically_increasing_id()
        )
    )
    return indexed, metrics["rows"]


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` and ``in_degree`` of each ``node`` in ``nodes`` or ``edges``.

    Edges must be distinct. A score is a base shared by all nodes plus the node's incoming contributions. Scores sum
    to 1, so any mass not received belongs to dangling nodes and is added to the next base without an extra pass.
    """
    nodes, num_nodes = _index_nodes(nodes, edges)
    indexed_edges = HotKeys(edges, "dst").join(
        edges, nodes.selectExpr("node AS dst", "id AS target")
    )
    indexed_edges = HotKeys(edges, "src").join(
        indexed_edges.drop("dst"), nodes.selectExpr("node AS src", "id", "out_degree")
    )
    indexed_edges = materialize(indexed_edges.drop("src"))

    # Cache the adjacency lists so that each iteration shuffles only scores, never edges.
    hot_keys = HotKeys(indexed_edges, "id")
    adjacency = _build_adjacency_lists(
        indexed_edges,
        hot_keys,
        "target",
        get_task_count(edges.sparkSession),
        "out_degree",
    )
    # Contributions are expressed in units of the base score. This keeps changing literals out of the expensive stage,
    # so its generated code is compiled once rather than on every iteration.
    base_score = scale = 1 / max(num_nodes, 1)
    received = nodes.select("id", lit(0.0).alias("received"))
    contribution = ((1 + zeroifnull("extra")) / col("out_degree")).alias("share")
    try:
        for _ in range(iterations):
            scaled_received = received.select(
                "id", (col("received") * (damping * scale / base_score)).alias("extra")
            )
            sources = adjacency.join(
                hot_keys.replicate(scaled_received).hint("merge"),
                hot_keys.join_columns,
                "left",
            )
            contributions = sources.select("targets", contribution).select(
                explode("targets").alias("id"), "share"
            )
            received, metrics = materialize_with_metrics(
                contributions.groupBy("id").agg(F.sum("share").alias("received")),
                sum=F.sum("received"),
            )
            scale, base_score = base_score, (
                1 - damping * base_score * (metrics["sum"] or 0.0)
            ) / max(num_nodes, 1)
    finally:
        adjacency.unpersist()

    score = base_score + damping * scale * zeroifnull("received")
    return nodes.join(received.hint("merge"), "id", "left").select(
        "node", score.alias("score"), "in_degree"
    )
