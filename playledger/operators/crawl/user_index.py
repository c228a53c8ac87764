"""Dense integer indexing of accounts. Account ids are too large for the factor model, which needs small integers."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from playledger.operators.ordering import assign_row_numbers
from playledger.operators.skew import join_dimension

log = logging.getLogger(__name__)


def union_shards(*shards: DataFrame) -> DataFrame:
    """Union the per-worker DataFrames, keeping duplicates and adding each one's argument position as ``shard``."""
    tagged = [df.withColumn("shard", lit(shard)) for shard, df in enumerate(shards)]
    return reduce(DataFrame.unionByName, tagged)


def index_users(
    users: DataFrame, order_by: Sequence[str], distinct: bool = True
) -> DataFrame:
    """Assign each ``user_id`` a ``user_idx`` in order of first occurrence, and count its rows as ``sightings``.

    If ``distinct`` is false, assign an index to every row instead and keep the input columns.
    """
    if distinct:
        first_seen = users.groupBy("user_id").agg(
            F.min(struct(*order_by)).alias("at"), F.count("*").alias("sightings")
        )
        users = first_seen.select("user_id", "sightings", "at.*")
    indexed, count = assign_row_numbers(users, [*order_by, "user_id"], "user_idx")
    log.info("found %d users", count)
    return indexed.select(
        "user_idx", *(["user_id", "sightings"] if distinct else users.columns)
    )


def index_sharded_users(users: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Index every row both globally and within its ``shard``, which must be the first column in ``order_by``."""
    indexed = index_users(users, order_by, distinct=False)
    shard_offsets = indexed.groupBy("shard").agg(F.min("user_idx").alias("start"))
    shard_pos = (col("user_idx") - col("start")).alias("shard_pos")
    return join_dimension(indexed, shard_offsets, "shard").select(
        "user_idx", "user_id", "shard", shard_pos
    )


def get_next_user_idx(index: DataFrame) -> int:
    """Return the maximum ``user_idx`` in ``index`` plus one, or 0 if the index is empty."""
    return index.agg(coalesce(F.max("user_idx") + 1, lit(0))).first()[0]


def extend_index(
    index: DataFrame, responses: DataFrame, next_user_idx: int
) -> DataFrame:
    """Return one ``user_idx`` per account, adding the new accounts found in ``responses``.

    Existing accounts keep their smallest index. New ones are numbered from ``next_user_idx`` by earliest response.
    """
    existing_users = index.groupBy("user_id").agg(F.min("user_idx").alias("user_idx"))
    fetched_users = responses.groupBy(col("steamid").alias("user_id")).agg(
        F.min("fetched_at").alias("first_seen")
    )
    new_users, _ = assign_row_numbers(
        fetched_users.join(existing_users, "user_id", "anti"),
        ["first_seen", "user_id"],
        "user_idx",
        next_user_idx,
    )
    return existing_users.withColumn("is_new", lit(False)).union(
        new_users.select("user_id", "user_idx", lit(True))
    )
