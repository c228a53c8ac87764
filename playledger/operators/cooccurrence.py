"""Item co-occurrence counts, computed as a tiled product of the set-by-item matrix with itself.

Items are hashed into blocks and sets into bands. Each task multiplies two blocks of one band into a dense tile of
counts. This avoids exploding sets into pair rows and limits skew: a large set is spread across many tiles, and a
frequent item across all bands.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from playledger.functions.columns import with_computed_columns
from playledger.operators.ragged import gather_indices, parent_indices, flatten_lists
from playledger.workspace import get_task_count

BLOCK_ITEMS = 1024
BAND_ENTRIES = 1_000_000

_PRODUCTS_PER_STEP = 2**22


def _count_tile(tile: pa.Table) -> pa.Table:
    (left, left_offsets), (right, right_offsets) = flatten_lists(
        tile["items"]
    ), flatten_lists(tile["other_items"])
    left = left.dictionary_encode()
    right = right.dictionary_encode()
    rows = left.indices.to_numpy().astype(np.int64)
    columns = right.indices.to_numpy()
    set_indices = parent_indices(left_offsets)
    width = len(right.dictionary)

    counts = np.zeros(len(left.dictionary) * width, np.int64)
    cumulative_pairs = np.cumsum(np.diff(right_offsets)[set_indices])
    splits = np.searchsorted(
        cumulative_pairs,
        np.arange(_PRODUCTS_PER_STEP, cumulative_pairs[-1], _PRODUCTS_PER_STEP),
    )
    for step_rows, step_sets in zip(
        np.split(rows, splits), np.split(set_indices, splits)
    ):
        right_indices, lengths = gather_indices(right_offsets, step_sets)
        counts += np.bincount(
            np.repeat(step_rows * width, lengths) + columns[right_indices],
            minlength=len(counts),
        )

    cells = np.flatnonzero(counts)
    item = left.dictionary.to_numpy()[cells // width]
    other_item = right.dictionary.to_numpy()[cells % width]
    unique_pairs = (
        item <= other_item
        if tile["block"][0] == tile["other_block"][0]
        else slice(None)
    )
    low = np.minimum(item, other_item)
    high = np.maximum(item, other_item)
    return pa.table(
        {
            "item": low[unique_pairs],
            "other_item": high[unique_pairs],
            "shared": counts[cells][unique_pairs],
        }
    )


def count_cooccurrences(
    sets: DataFrame, block_items: int = BLOCK_ITEMS, band_entries: int = BAND_ENTRIES
) -> DataFrame:
    """Return one row per co-occurring pair ``item <= other_item``, given rows of ``set_id`` and distinct ``items``.

    ``shared`` is the number of sets containing both items. For a self-pair, it is the number of sets containing the item.
    """
    n_entries, n_items = (
        sets.select(explode("items"))
        .agg(count("*"), approx_count_distinct("col"))
        .first()
    )
    n_blocks = max(1, math.ceil(n_items / block_items))
    n_bands = max(1, math.ceil(n_entries / n_blocks / band_entries))

    def get_block(item: Column) -> Column:
        return pmod(xxhash64(item), lit(n_blocks))

    def select_block_items(block: Column) -> Column:
        return struct(block, F.filter("items", lambda item: get_block(item) == block))

    tiles = (
        with_computed_columns(
            sets,
            pieces=transform(
                array_distinct(transform("items", get_block)), select_block_items
            ),
        )
        .select(pmod(xxhash64("set_id"), lit(n_bands)).alias("band"), "pieces")
        .select("*", inline("pieces").alias("block", "items"))
        .select(
            "band",
            "block",
            "items",
            inline("pieces").alias("other_block", "other_items"),
        )
        .filter(col("block") <= col("other_block"))
    )
    tile_keys = ["block", "other_block", "band"]
    partial_counts = (
        tiles.repartition(
            max(get_task_count(sets.sparkSession), n_blocks * n_bands), *tile_keys
        )
        .groupBy(*tile_keys)
        .applyInArrow(_count_tile, "item BIGINT, other_item BIGINT, shared BIGINT")
    )
    return (
        partial_counts
        if n_bands == 1
        else partial_counts.groupBy("item", "other_item").agg(
            F.sum("shared").alias("shared")
        )
    )
