"""Group documents by the Jaccard similarity of their word shingles, using an exact prefix-tree similarity join.

Candidates come from prefix filtering: under a global token order, two similar sets must share a prefix token
(Chaudhuri, Ganti and Kaushik, ICDE 2006). Candidates are co-located and compared in a prefix tree. Identical sets are
deduplicated first and each task emits only spanning edges, so no stage materializes all pairs in a group.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from playledger.llm.arrays import rebatch_by_key, run_offsets
from playledger.llm.frames import Batches, map_sorted, settle, unwrap_row, wrap_row
from playledger.llm.prefix_tree import find_spanning_edges
from playledger.llm.shingle_sets import build_shingle_sets
from playledger.operators.graph import connected_components
from playledger.operators.ragged import flatten_lists
from playledger.operators.skew import join_dimension, salted_join

CHUNK_TOKENS = 500_000

# Fixed overhead added to each set's token count, which also bounds the number of small sets per chunk.
_SET_WEIGHT = 1_000
_ROWS_PER_BATCH = 256


def _build_candidate_groups(
    shingle_sets: DataFrame, threshold: Fraction, chunk_tokens: int
) -> DataFrame:
    """Return one row per ``node`` and candidate group (``circle``), with the node's ``weight``.

    Sets that share a prefix token are grouped under their minimum node hash. Near-duplicates share most of their
    prefix, so they fall into a few groups instead of one per token.
    """
    min_overlap = expr(
        f"(n_shingles * {threshold.numerator} - 1) div {threshold.denominator} + 1"
    )
    prefixes = shingle_sets.select(
        "node",
        least(size("tokens") + _SET_WEIGHT, lit(chunk_tokens)).alias("weight"),
        explode(
            F.slice("tokens", 1, (size("tokens") - min_overlap + 1).cast("int"))
        ).alias("token"),
    )
    token_groups = prefixes.groupBy("token").agg(
        F.min(xxhash64("node")).alias("circle"), count("*").alias("sets")
    )
    return (
        salted_join(prefixes, token_groups.filter("sets > 1"), "token")
        .select("circle", "node", "weight")
        .distinct()
    )


def _link_tiles(batches: Batches, threshold: Fraction) -> Batches:
    for batch in rebatch_by_key(batches, "tile", _ROWS_PER_BATCH):
        tokens, offsets = flatten_lists(batch["tokens"])
        tokens = tokens.to_numpy()
        sizes = batch["n_shingles"].to_numpy()
        labels = batch["label"].dictionary_encode().indices.to_numpy()
        tile_offsets = run_offsets(batch["tile"].to_numpy())
        edges = []
        for start, end in zip(tile_offsets, tile_offsets[1:]):
            tile = (
                tokens[offsets[start] : offsets[end]],
                offsets[start : end + 1],
                sizes[start:end],
                labels[start:end],
            )
            edges += [
                (start + i, start + j) for i, j in find_spanning_edges(*tile, threshold)
            ]
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch(
            {"src": batch["node"].take(src), "dst": batch["node"].take(dst)}
        )


def _find_edges(
    tile_assignments: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find similarity edges within each ``tile``, skipping pairs of nodes with the same ``label``."""
    tiles = tile_assignments.select("tile", "node", "label").join(
        shingle_sets.hint("merge"), "node"
    )
    return settle(
        map_sorted(
            tiles,
            "tile",
            partial(_link_tiles, threshold=threshold),
            "src string, dst string",
        )
    )


def _chunk_id(num_chunks: Column | str, seed: int = 0) -> Column:
    return pmod(xxhash64("node", lit(seed)), num_chunks)


def _assign_initial_tiles(candidates: DataFrame) -> DataFrame:
    """Assign each set to up to two tiles of its candidate group by hash.

    A small group is a single tile. In larger groups, the overlap connects near-duplicates across tiles.
    """
    chunked = candidates.withColumn(
        "chunk",
        explode(array_distinct(array(_chunk_id("chunks"), _chunk_id("chunks", 1)))),
    )
    return chunked.withColumns(
        {"tile": xxhash64("circle", "chunk"), "label": col("node")}
    )


def _assign_remaining_tiles(
    candidates: DataFrame, components: DataFrame, chunk_tokens: int
) -> DataFrame:
    """Assign tiles that cover all pairs in a large group, except those already connected in its heaviest component."""
    labelled = candidates.join(components, "node", "left").withColumn(
        "label", coalesce("component", "node")
    )
    component_weights = labelled.groupBy("circle", "label").agg(
        F.sum("weight").alias("weight")
    )
    chunk_counts = component_weights.groupBy("circle").agg(
        F.max(struct("weight", "label"))["label"].alias("core"),
        ceil(F.max("weight") / chunk_tokens).alias("inner"),
        ceil((F.sum("weight") - F.max("weight")) / chunk_tokens).alias("outer"),
    )
    # Chunk ids count up from 0 for the heaviest component (``core``) and down from -1 for the rest.
    in_core = col("label") == col("core")
    chunk = when(in_core, _chunk_id("inner")).otherwise(-1 - _chunk_id("outer"))
    partner_chunks = sequence(
        -col("outer"), when(in_core, -1).otherwise(col("inner") - 1)
    )
    return (
        join_dimension(labelled, chunk_counts.filter("outer > 0"), "circle")
        .select(
            "circle",
            "node",
            "label",
            chunk.alias("chunk"),
            explode(partner_chunks).alias("partner"),
        )
        .filter("chunk != partner")
        .withColumn(
            "tile",
            xxhash64("circle", least("chunk", "partner"), greatest("chunk", "partner")),
        )
    )


def _find_components(
    shingle_sets: DataFrame, threshold: Fraction, chunk_tokens: int
) -> DataFrame:
    candidates = settle(_build_candidate_groups(shingle_sets, threshold, chunk_tokens))
    chunk_counts = candidates.groupBy("circle").agg(
        ceil(F.sum("weight") / chunk_tokens).alias("chunks")
    )
    candidates = join_dimension(
        candidates, chunk_counts.filter("chunks > 1"), "circle", "left"
    ).fillna({"chunks": 1})
    edges = _find_edges(_assign_initial_tiles(candidates), shingle_sets, threshold)
    components = connected_components(edges)
    large_groups = candidates.filter("chunks > 1")
    if large_groups.isEmpty():
        return components
    extra_edges = _find_edges(
        _assign_remaining_tiles(large_groups, components, chunk_tokens),
        shingle_sets,
        threshold,
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(edges.union(extra_edges))
    )


def _document_key_columns(key: str, text: str) -> dict[str, Column]:
    return {"doc_id": col(key).cast("long"), "text_hash": xxhash64(text)}


def _with_representative(
    docs: DataFrame,
    width: int,
    threshold: float,
    key: str,
    text: str,
    chunk_tokens: int,
) -> DataFrame:
    """Return each row's document key and ``n_shingles``, with the key of its group's representative as ``first``."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word or more, and the threshold must be above 0 and at most 1"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    texts = wrap_row(
        docs, **_document_key_columns(key, text), text=col(text).cast("string")
    ).drop("row")
    shingled = settle(build_shingle_sets(texts, width, threshold_ratio))
    candidates = shingled.filter(col("node").isNotNull())
    shingle_sets = settle(
        candidates.select("node", "n_shingles", "tokens").dropDuplicates(["node"])
    )
    components = _find_components(shingle_sets, threshold_ratio, chunk_tokens).select(
        "node", "component"
    )

    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    # Aggregate duplicates to one row per node before choosing representatives, so they only add to the final join.
    nodes = (
        candidates.groupBy("node")
        .agg(F.min(sort_key).alias("first"))
        .join(components, "node", "left")
    )
    nodes = settle(nodes.withColumn("component", coalesce("component", "node")))
    representatives = nodes.groupBy("component").agg(F.min("first").alias("first"))
    node_lookup = join_dimension(
        nodes.drop("first"), representatives, "component"
    ).drop("component")
    singletons = shingled.filter(col("node").isNull()).select(
        "doc_id", "text_hash", "n_shingles", sort_key.alias("first")
    )
    return (
        join_dimension(candidates.drop("tokens"), node_lookup, "node")
        .select(singletons.columns)
        .union(singletons)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    chunk_tokens: int = CHUNK_TOKENS,
) -> DataFrame:
    """Return each document's integer ``key``, ``n_shingles`` and ``component_id``, the smallest key in its component.

    Each document is represented as a set of ``width``-word shingles, with ASCII letters lowercased; a shorter document
    is a single shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``. Shingles are
    compared by 52-bit hash, so two 1,000-word texts have a collision once in a few billion cases. Each task compares
    about twice ``chunk_tokens`` shingles at a time; this setting does not affect the result.

    Null text or text without words yields an empty set and no edges. Every row counts as a document, including
    duplicate keys and duplicate rows. Rows with null keys are linked normally, but ``component_id`` is null only if
    every key in the group is null.
    """
    grouped = _with_representative(docs, width, threshold, key, text, chunk_tokens)
    return grouped.select(
        col("doc_id").alias(key),
        "n_shingles",
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest key (nulls last) in each group from :func:`find_near_duplicate_groups`.

    Rows with the same key and text are deduplicated, even if the text is empty. Ties are broken deterministically.
    """
    representatives = _with_representative(
        docs, width, threshold, key, text, CHUNK_TOKENS
    ).select("first.doc_id", "first.text_hash")
    join_key = struct(
        *[
            column.alias(name)
            for name, column in _document_key_columns(key, text).items()
        ]
    )
    first_row = min_by("row", to_json(col("row").dropFields(text))).alias("row")
    deduplicated = wrap_row(docs, identity=join_key).groupBy("identity").agg(first_row)
    return unwrap_row(
        deduplicated.join(
            representatives.select(struct("*").alias("identity")).distinct(),
            "identity",
            "semi",
        )
    )
