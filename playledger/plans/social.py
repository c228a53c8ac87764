"""Jobs that analyse the friendship graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, stack

from playledger.operators import graph
from playledger.operators.crawl.replies import get_latest_valid_replies, parse_friends
from playledger.operators.games import friendships
from playledger.operators.games.friendships import (
    materialize_friend_edges,
    build_friend_edges,
)
from playledger.operators.games.from_friends import game_audience
from playledger.operators.games.libraries import get_favourite_games, pack_max_playtime
from playledger.sources.inputs import read_input, read_inputs


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the friendship graph's connected components; a friend list crawl never leaves its starting component."""
    edges = build_friend_edges(
        read_input(spark, data_dir, "friend_lists"), to_self=True
    ).toDF("src", "dst")
    return graph.connected_components(edges).withColumnRenamed("node", "steamid")


def friend_crawl_depth(
    spark: SparkSession, data_dir: str, start: DataFrame | None = None
) -> DataFrame:
    """Compute each account's hop distance from the ``steamid`` seeds in ``start`` (default: all crawled accounts)."""
    start = read_input(spark, data_dir, "api_responses") if start is None else start
    seeds = (
        start.select("steamid")
        .distinct()
        .select("steamid", "steamid")
        .toDF("node", "label")
    )
    edges = build_friend_edges(read_input(spark, data_dir, "friend_lists")).toDF(
        "src", "dst"
    )
    node_labels = graph.propagate_labels(edges, seeds, by_majority=False)
    return node_labels.select("node", "hops", "label").toDF(
        "steamid", "depth", "origin"
    )


def friend_taste_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a favourite game for accounts without playtime using label propagation over the friendship graph."""
    friend_lists, owned_games = read_inputs(
        spark, data_dir, "friend_lists", "owned_games"
    )
    bidirectional_pairs = stack(
        lit(2), "steamid", "friend_id", "friend_id", "steamid"
    ).alias("src", "dst")
    edges = build_friend_edges(friend_lists).select(bidirectional_pairs)
    seeds = get_favourite_games(owned_games).toDF("node", "label")
    node_labels = graph.propagate_labels(edges, seeds, by_majority=True)
    return node_labels.select("node", "label", "hops", "support").toDF(
        "steamid", "appid", "hops", "support"
    )


def friend_influence_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score each account's influence with PageRank, for weighting friends' playtime or prioritising the crawl."""
    friend_lists = read_input(spark, data_dir, "friend_lists")
    accounts = friend_lists.select(col("steamid").alias("node"))
    ranked = graph.page_rank(
        accounts,
        materialize_friend_edges(friend_lists).toDF("src", "dst"),
        iterations,
        damping,
    )
    return ranked.toDF("steamid", "influence", "followers")


def friend_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friendships added and removed between the stored friend lists and the latest crawl."""
    stored_lists, responses = read_inputs(
        spark, data_dir, "friend_lists", "api_responses"
    )
    return friendships.diff_friend_lists(
        stored_lists, get_latest_valid_replies(parse_friends(responses), "friends")
    )


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank uncrawled friends by how many users' friend-based recommendations their libraries would improve."""
    friend_lists, owned_games = read_inputs(
        spark, data_dir, "friend_lists", "owned_games"
    )
    return friendships.find_crawl_frontier(
        materialize_friend_edges(friend_lists), owned_games
    )


def approx_game_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each game's players and estimate how many accounts have a friend who plays it."""
    friend_lists, owned_games = read_inputs(
        spark, data_dir, "friend_lists", "owned_games"
    )
    return game_audience(
        build_friend_edges(friend_lists), pack_max_playtime(owned_games)
    )
