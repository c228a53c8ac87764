"""Find near-duplicate vectors using a forest of random-projection trees (Dasgupta and Freund, STOC 2008) with spill.

Each node splits its unit vectors by a random hyperplane through the origin, and vectors near it go to both children.
The hyperplane is derived from the node id, so tasks route vectors locally and only node sizes are shuffled. A node
becomes a leaf once it is small, or its variance is too low to split effectively. Vectors within a leaf are compared
exactly, and large leaves are divided into tiles.

A pair is counted only in the first leaf containing both vectors, so links are counted within tasks and never
materialized. Vectors within half the threshold angle of a large leaf's centroid are all linked, by the triangle
inequality. They form a *clique*, whose pairs are counted without being compared.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    md5,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from playledger.functions.columns import let
from playledger.llm.arrays import lengths_to_offsets, rebatch_by_key, mix64
from playledger.llm.frames import Batches, map_sorted, settle
from playledger.operators.graph import connected_components
from playledger.operators.ragged import (
    from_matrix,
    parent_indices,
    to_matrix,
    flatten_lists,
)
from playledger.operators.skew import join_dimension, salted_join

_NUM_PLANES = 1_024
_SKETCH_SIZE = 16
_VECTORS_PER_BATCH = 512
_LEVELS_PER_PASS = 8
_MIN_SPREAD = 1e-3
_ROUNDING_TOLERANCE = 1e-9
_ROUTED_SCHEMA = "point string, nodes array<long>, sketch array<float>"
_MATCHES_SCHEMA = "point string, src string, dst string, n_links long"


@dataclass(frozen=True)
class ForestParams:
    """Forest parameters: the number of ``trees``, the size at which nodes stop splitting, and the tile side length.

    ``spill`` is the half-width of the overlap, in units of the distance between two vectors at the threshold. With the
    defaults, a split separates such a pair with probability 0.023, so the forest misses one pair in a million at depth 8
    and one in 700 at depth 25, which is enough for billions of vectors. Closer pairs are missed less often.
    """

    trees: int = 8
    leaf_size: int = 256
    spill: float = 0.35
    tile_size: int = 512
    seed: int = 0


def _rescale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, each scaled by a power of two to avoid overflow or underflow when squaring."""
    matrix = to_matrix(vectors)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _descend(
    points: np.ndarray,
    planes: np.ndarray,
    frontier: tuple[np.ndarray, ...],
    margin: float,
) -> list[np.ndarray]:
    """Route each (point, node, levels) in ``frontier`` down that many levels. Return point indices and their nodes."""
    (point, node, levels), finished = frontier, []
    while len(point):
        node = node.view(np.uint64)
        projections = np.einsum("ij,ij->i", points[point], planes[node % _NUM_PLANES])
        side, indices = np.nonzero([projections <= margin, projections >= -margin])
        point = point[indices]
        levels = levels[indices] - 1
        node = mix64(node[indices] + side.astype(np.uint64) + 1).view(np.int64)
        finished.append((point[levels == 0], node[levels == 0]))
        point = point[levels > 0]
        node = node[levels > 0]
        levels = levels[levels > 0]
    return [np.concatenate(arrays) for arrays in zip(*finished)]


def _route_points(batches: Batches, margin: float, seed: int) -> Batches:
    planes = np.empty((0, 0))
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            if planes.shape[1] != dim:
                planes = np.random.default_rng(seed).standard_normal(
                    (_NUM_PLANES + _SKETCH_SIZE, dim)
                )
            dim_batch = batch.filter(dims == dim)
            for start in range(0, len(dim_batch), _VECTORS_PER_BATCH):
                chunk = dim_batch[start : start + _VECTORS_PER_BATCH]
                (matrix, norms), (moves, offsets) = _rescale_vectors(
                    chunk["vector"]
                ), flatten_lists(chunk["moves"])
                points = matrix / norms[:, None]
                frontier = (
                    parent_indices(offsets),
                    moves.field("node").to_numpy(),
                    moves.field("levels").to_numpy(),
                )
                point, node = _descend(points, planes, frontier, margin)
                sketch = from_matrix(
                    (points @ planes[_NUM_PLANES:].T).astype(np.float32)
                )
                nodes = pa.ListArray.from_arrays(
                    lengths_to_offsets(np.bincount(point)), node[np.argsort(point)]
                )
                yield pa.record_batch(
                    {"point": chunk["point"], "nodes": nodes, "sketch": sketch}
                )


def _grow(points: DataFrame, threshold: float, shape: ForestParams) -> DataFrame:
    """Build the forest and return ``point``, ``leaf`` and leaf ``size`` rows for all leaves with at least two points."""
    max_distance = math.sqrt(2 - 2 * threshold)
    roots = transform(
        sequence(lit(1), lit(shape.trees)), lambda tree: xxhash64("family", tree)
    )
    assignments = points.select("point", explode(roots).alias("node"))
    spread, leaves = lit(math.inf), []
    while True:
        nodes = (
            assignments.groupBy("node")
            .agg(count("*").alias("size"), spread.alias("spread"))
            .filter("size > 1")
        )
        should_split = (col("size") > shape.leaf_size) & (
            col("spread") > max(max_distance**2, _MIN_SPREAD)
        )
        levels = when(
            should_split,
            least(ceil(log2(col("size") / shape.leaf_size)) + 1, lit(_LEVELS_PER_PASS)),
        )
        nodes = nodes.select("node", "size", levels.alias("levels"))
        assignments = settle(
            salted_join(assignments.select("point", "node"), nodes, "node")
        )
        leaves.append(
            assignments.filter(isnull("levels")).select(
                "point", col("node").alias("leaf"), "size"
            )
        )
        pending = assignments.filter(isnotnull("levels"))
        if pending.isEmpty():
            return reduce(DataFrame.union, leaves)
        moves = pending.groupBy("point").agg(
            collect_list(struct("node", "levels")).alias("moves")
        )
        route = partial(
            _route_points, margin=shape.spill * max_distance, seed=shape.seed
        )
        routed = (
            points.select("point", "vector")
            .join(moves, "point")
            .mapInArrow(route, _ROUTED_SCHEMA)
        )
        assignments = settle(routed).select(
            "point", explode("nodes").alias("node"), "sketch"
        )
        # The variance along a random direction estimates the mean squared distance from the node's centroid.
        spread = (
            sum(var_pop(col("sketch")[axis]) for axis in range(_SKETCH_SIZE))
            / _SKETCH_SIZE
        )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize(vector: Column) -> Column:
    """Scale to unit length, first dividing by the largest absolute component to avoid overflow or underflow."""

    def divide(values: Column, scalar: Column) -> Column:
        return let(
            scalar,
            lambda divisor: transform(
                values, lambda x: try_divide(x.cast("double"), divisor)
            ),
        )

    max_abs = greatest(array_max(vector), -array_min(vector))
    return let(
        divide(vector, max_abs),
        lambda scaled: divide(scaled, sqrt(_dot(scaled, scaled))),
    )


def _find_cliques(
    points: DataFrame, large_leaves: DataFrame, threshold: float
) -> DataFrame:
    """Assign a ``clique`` to each ``point`` near a large leaf's centroid, using the largest leaf if several qualify."""
    members = large_leaves.join(points.select("point", "vector"), "point").withColumn(
        "unit", _l2_normalize(col("vector"))
    )
    sums = (
        members.select("leaf", posexplode("unit"))
        .groupBy("leaf", "pos")
        .agg(F.sum("col").alias("part"))
    )
    centroids = sums.groupBy("leaf").agg(
        sort_array(collect_list(struct("pos", "part"))).alias("parts")
    )
    joined = join_dimension(
        members,
        centroids.select("leaf", _l2_normalize(col("parts.part")).alias("centre")),
        "leaf",
    )
    near_centroid = joined.filter(
        _dot(col("unit"), col("centre"))
        >= math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    )
    return near_centroid.groupBy("point").agg(
        F.max(struct("size", "leaf"))["leaf"].cast("string").alias("clique")
    )


def _assign_tiles(
    points: DataFrame, leaves: DataFrame, cliques: DataFrame, tile_size: int
) -> DataFrame:
    """Replicate each point, with its ``leaves``, to every ``tile`` that compares it. A tile pairs two blocks of a leaf.

    The ``inner`` blocks hold the leaf's largest clique and are never compared with each other. They are numbered upwards
    from 0, and the ``outer`` blocks downwards from -1.
    """
    clique_sizes = leaves.join(cliques, "point").groupBy("leaf", "clique").count()
    cores = clique_sizes.groupBy("leaf").agg(
        F.max(struct("count", "clique")).alias("core")
    )
    core_size = zeroifnull("core.count")
    layout = struct(
        "leaf",
        col("core.clique").alias("core"),
        ceil(core_size / tile_size).alias("inner"),
        ceil((col("size") - core_size) / tile_size).alias("outer"),
    )
    mixed_leaves = join_dimension(leaves, cores, "leaf", "left").filter(
        col("size") > core_size
    )
    point_layouts = mixed_leaves.groupBy("point").agg(collect_list(layout).alias("own"))

    in_core = col("clique").eqNullSafe(col("core"))
    block_hash = xxhash64("point", "leaf")
    block = when(in_core, pmod(block_hash, "inner")).otherwise(
        -1 - pmod(block_hash, "outer")
    )
    partner_blocks = sequence(
        -col("outer"), when(in_core, -1).otherwise(col("inner") - 1)
    )
    passthrough_cols = ["point", "clique", "vector", "copies"]
    return (
        points.join(point_layouts, "point")
        .select(*passthrough_cols, col("own.leaf").alias("leaves"), inline("own"))
        .select("*", block.alias("block"), explode(partner_blocks).alias("partner"))
        .select(
            *[*passthrough_cols, "leaves", "leaf"],
            xxhash64(
                "leaf", least("block", "partner"), greatest("block", "partner")
            ).alias("tile"),
            signum(col("block") - col("partner")).cast("byte").alias("side"),
        )
    )


def _shares_earlier_leaf(tile: pa.RecordBatch, members: np.ndarray) -> np.ndarray:
    """Return a boolean matrix marking the pairs of ``members`` that share a leaf with a smaller id than the tile's leaf."""
    leaves, offsets = flatten_lists(tile["leaves"].take(members))
    is_earlier = leaves.to_numpy() < tile["leaf"][0].as_py()
    distinct_leaves, leaf_indices = np.unique(
        leaves.to_numpy()[is_earlier], return_inverse=True
    )
    membership = np.zeros((len(members), len(distinct_leaves)), np.float32)
    membership[parent_indices(offsets)[is_earlier], leaf_indices] = 1
    membership = membership[:, membership.sum(axis=0) > 1]
    return membership @ membership.T > 0


def _component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        != labels
    ).any():
        labels = min_labels[min_labels]
    return labels


def _compare(batches: Batches, threshold: float) -> Batches:
    for tile in rebatch_by_key(batches, "tile"):
        (matrix, norms), side = (
            _rescale_vectors(tile["vector"]),
            tile["side"].to_numpy(),
        )
        adjacency = np.triu(
            (matrix @ matrix.T / np.outer(norms, norms) >= threshold)
            & (side[:, None] == -side),
            1,
        )
        clique = tile["clique"].dictionary_encode().indices.to_numpy()
        adjacency = (adjacency | adjacency.T) & (clique[:, None] != clique)
        members = np.flatnonzero(adjacency.any(axis=1))
        if len(members):
            adjacency = adjacency[np.ix_(members, members)] & ~_shares_earlier_leaf(
                tile, members
            )
            rows = tile.take(members)
            n_links = adjacency @ rows["copies"].to_numpy()
            edges = {
                "src": rows["clique"],
                "dst": rows["clique"].take(_component_labels(adjacency)),
            }
            yield pa.record_batch(
                {"point": rows["point"], **edges, "n_links": n_links}
            ).filter(n_links > 0)


def _cluster_points(
    points: DataFrame, threshold: float, shape: ForestParams
) -> DataFrame:
    """Return the ``point``, ``n_links`` per copy and ``component_id`` of each distinct vector."""
    leaves = _grow(points, threshold, shape)
    cliques = settle(
        _find_cliques(points, leaves.filter(col("size") > shape.tile_size), threshold)
    )
    points = points.join(cliques, "point", "left").withColumn(
        "clique", coalesce("clique", "point")
    )
    tiled_points = _assign_tiles(points, leaves, cliques, shape.tile_size)
    matches = settle(
        map_sorted(
            tiled_points,
            "tile",
            partial(_compare, threshold=threshold),
            _MATCHES_SCHEMA,
        )
    )

    degrees = matches.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    points = settle(points.drop("vector").join(degrees, "point", "left"))
    edges = matches.select("src", "dst").distinct()
    components = connected_components(edges).select(
        col("node").alias("clique"), "component"
    )
    totals = points.groupBy("clique").agg(
        F.sum("copies").alias("members"), F.min("least").alias("least")
    )
    totals = settle(
        totals.join(components, "clique", "left").withColumn(
            "component", coalesce("component", "clique")
        )
    )
    labelled = join_dimension(
        totals,
        totals.groupBy("component").agg(F.min("least").alias("component_id")),
        "component",
    )
    n_links = (zeroifnull("n_links") + col("members") - 1).alias("n_links")
    return settle(
        join_dimension(points, labelled.drop("least"), "clique").select(
            "point", n_links, "component_id"
        )
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    shape: ForestParams = ForestParams(),
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicate vectors and return each row's ``key``, ``n_links``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest key in the row's connected component, and ``kept`` marks the rows with that key.

    Two vectors with the same dimension and ``within`` value are linked if they share a leaf and their double-precision
    cosine similarity is at least ``threshold``. Identical vectors are indexed once and are always linked. A group of
    near-duplicates has linear cost if it forms a clique; otherwise its comparisons are distributed across all tasks.

    A vector has no links if it is null, empty or zero, has a null or non-finite component, or has a null ``within``.
    Every row counts as a vector, so duplicate rows link to each other and get the same ``kept`` value. Null keys are
    ignored when choosing the component id; if a component has only null keys, its id is null and its rows are kept.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    df = vectors.select(key, vector, col(within) if within else lit(0)).toDF(
        "id", "vector", "group"
    )
    is_finite = forall("vector", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = isnotnull("group") & is_finite & exists("vector", lambda x: x != 0)
    df = df.withColumn("point", when(is_valid, md5(to_json(struct("group", "vector")))))
    points = settle(
        df.filter(isnotnull("point"))
        .groupBy("point", xxhash64("group", size("vector")).alias("family"))
        .agg(
            first("vector").alias("vector"),
            count("*").alias("copies"),
            F.min("id").alias("least"),
        )
    )
    clusters = _cluster_points(points, threshold, shape)
    component_id = coalesce("component_id", "id")
    return salted_join(
        settle(df.select("id", "point")), clusters, "point", "left"
    ).select(
        col("id").alias(key),
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )
