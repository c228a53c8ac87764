"""Friend graph operators. Edges are ``(steamid, friend_id)`` rows, directed from an account to each listed friend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    lit,
    when,
    zeroifnull,
)

from playledger.operators.ordering import assign_row_numbers
from playledger.operators.skew import HotKeys, salted_join
from playledger.workspace import materialize

# Approximate number of friends per list.
_LIST_SIZE = 8


def build_friend_edges(friend_lists: DataFrame, to_self: bool = False) -> DataFrame:
    """Explode friend lists into non-null edges, keeping duplicates. ``to_self`` adds a self-loop for each list."""
    friend_ids = col("friends.steamid")
    if to_self:
        friend_ids = array_append(coalesce(friend_ids, array()), col("steamid"))
    return friend_lists.select(
        "steamid", explode(friend_ids).alias("friend_id")
    ).dropna()


def build_distinct_edges(friend_lists: DataFrame) -> DataFrame:
    """Return deduplicated edges. Lists are merged as arrays, except for hot keys with too many lists for one task."""
    regular_rows, hot_rows = HotKeys(friend_lists, "steamid", _LIST_SIZE).separate(
        friend_lists
    )
    id_lists = regular_rows.select(
        "steamid", col("friends.steamid").alias("ids")
    ).repartition("steamid")
    merged = id_lists.groupBy("steamid").agg(flatten(collect_list("ids")).alias("ids"))
    edges = merged.select(
        "steamid", explode(array_distinct("ids")).alias("friend_id")
    ).dropna()
    return (
        edges
        if hot_rows is None
        else edges.union(build_friend_edges(hot_rows).distinct())
    )


def materialize_friend_edges(friend_lists: DataFrame) -> DataFrame:
    """Materialize the distinct edges for reuse, excluding self-loops."""
    return materialize(
        build_distinct_edges(friend_lists).filter(col("steamid") != col("friend_id"))
    )


def find_most_connected_account(friend_lists: DataFrame) -> str | None:
    """Return the account with the most friend entries across all its rows, breaking ties by smaller id."""
    friend_counts = friend_lists.groupBy("steamid").agg(
        F.sum(zeroifnull(array_size("friends.steamid"))).alias("elements")
    )
    top_account = friend_counts.orderBy(desc("elements"), "steamid").first()
    return top_account.steamid if top_account else None


def diff_friend_lists(stored_lists: DataFrame, latest_lists: DataFrame) -> DataFrame:
    """Return the friends ``added`` or ``removed`` between each account's stored lists and its single latest list.

    Only accounts with a list on both sides are compared, so private or uncrawled accounts produce no removals.
    """
    latest_lists = materialize(latest_lists)
    non_null_lists = stored_lists.filter(col("friends").isNotNull())
    matched_stored = materialize(
        salted_join(
            non_null_lists,
            latest_lists.select("steamid"),
            "steamid",
            "semi",
            _LIST_SIZE,
        )
    )
    matched_latest = latest_lists.join(
        matched_stored.select("steamid").distinct(), "steamid"
    )
    fetch_times = latest_lists.select("steamid", col("fetched_at").alias("seen_at"))
    old_edges = salted_join(
        materialize_friend_edges(matched_stored), fetch_times, "steamid"
    )
    new_edges = matched_latest.select(
        "steamid",
        explode(array_distinct("friends.steamid")).alias("friend_id"),
        "fetched_at",
    )
    change_type = when(col("seen_at").isNull(), "added").when(
        col("fetched_at").isNull(), "removed"
    )
    return (
        old_edges.join(
            new_edges.filter(col("steamid") != col("friend_id")),
            ["steamid", "friend_id"],
            "full",
        )
        .select(
            "steamid",
            "friend_id",
            change_type.alias("change"),
            coalesce("seen_at", "fetched_at").alias("seen_at"),
        )
        .filter(col("change").isNotNull())
    )


def find_crawl_frontier(edges: DataFrame, libraries: DataFrame) -> DataFrame:
    """Return friends with no stored library, prioritized by the number of accounts that list them.

    ``stranded`` counts the ``referrers`` that have no crawled friends and so currently get no recommendations.
    """
    crawled = libraries.select(
        col("steamid").alias("friend_id"), lit(True).alias("crawled")
    ).distinct()
    flagged_edges = materialize(salted_join(edges, crawled, "friend_id", "left"))
    covered_accounts = (
        flagged_edges.filter("crawled")
        .select("steamid", lit(True).alias("served"))
        .distinct()
    )
    frontier = (
        salted_join(
            flagged_edges.filter(col("crawled").isNull()),
            covered_accounts,
            "steamid",
            "left",
        )
        .groupBy("friend_id")
        .agg(
            count("*").alias("referrers"),
            count_if(col("served").isNull()).alias("stranded"),
        )
    )
    return assign_row_numbers(
        frontier, [desc("referrers"), "friend_id"], "priority", start=1
    )[0]
