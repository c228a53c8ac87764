"""Jobs that rank games by popularity, friends' playtime and similarity."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, sort_array

from playledger.operators.crawl.replies import get_latest_profiles, get_latest_libraries
from playledger.operators.games import (
    evaluation,
    from_friends,
    libraries,
    popular,
    similarity,
)
from playledger.operators.games.catalog import get_catalog_entries, join_catalog
from playledger.operators.games.factors import active_users
from playledger.operators.games.friendships import (
    find_most_connected_account,
    materialize_friend_edges,
    build_friend_edges,
)
from playledger.operators.ranking import LIST_LENGTH
from playledger.operators.similar_sets import (
    NUM_BANDS,
    HASHES_PER_BAND,
    find_similar_sets,
)
from playledger.operators.skew import salted_join
from playledger.sources.inputs import read_input, read_inputs
from playledger.sources.views import run_sql_with_views
from playledger.workspace import run_concurrently, materialize


def _read_packed_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    return libraries.pack_max_playtime(read_input(spark, data_dir, "owned_games"))


def load_edges_and_libraries(
    spark: SparkSession, data_dir: str, repeats_count: bool
) -> list[DataFrame]:
    """Materialize the friend edges and packed libraries, counting duplicates only if ``repeats_count`` is true."""
    friend_lists, owned_games = read_inputs(
        spark, data_dir, "friend_lists", "owned_games"
    )
    if repeats_count:
        tasks = [
            lambda: materialize(build_friend_edges(friend_lists)),
            lambda: materialize(libraries.pack_total_playtime(owned_games)),
        ]
    else:
        tasks = [
            lambda: materialize_friend_edges(friend_lists),
            lambda: materialize(libraries.pack_max_playtime(owned_games)),
        ]
    return run_concurrently(spark, tasks)


def game_playtime_totals(
    spark: SparkSession,
    data_dir: str,
    sql: str = "SELECT * FROM game_totals",
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Aggregate minutes, owners and players per game. ``sql`` may use ``game_totals``, ``owned_games`` and ``args``."""
    owned_games = read_input(spark, data_dir, "owned_games")
    return run_sql_with_views(
        spark,
        sql,
        args,
        owned_games=owned_games,
        game_totals=libraries.compute_game_totals(owned_games),
    )


def game_ownership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's owners gained, owners lost and minutes played since the stored crawl."""
    owned_games, responses = read_inputs(
        spark, data_dir, "owned_games", "api_responses"
    )
    return libraries.compute_ownership_changes(
        owned_games, get_latest_libraries(responses)
    )


def approx_playtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of minutes played among each game's players."""
    return libraries.compute_playtime_quantiles(_read_packed_libraries(spark, data_dir))


def recommend_popular_by_country(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the ``k`` most played games per country."""
    owned_games, responses = read_inputs(
        spark, data_dir, "owned_games", "api_responses"
    )
    return popular.popular_by_country(
        libraries.pack_max_playtime(owned_games),
        get_latest_profiles(responses, "loccountrycode"),
        k,
    )


def recommend_trending_by_genre(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the ``k`` most played games per genre over the last two weeks."""
    recent_games, game_details = read_inputs(
        spark, data_dir, "recent_games", "game_details"
    )
    return popular.trending_by_genre(
        active_users(recent_games),
        get_catalog_entries(game_details, "name", "genres", dedupe=True),
        k,
    )


def recommend_from_friends(
    spark: SparkSession, data_dir: str, user: str | None = None, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the games most played by the friends of ``user`` (default: the most connected account)."""
    friend_lists, owned_games, game_details = read_inputs(
        spark, data_dir, "friend_lists", "owned_games", "game_details"
    )
    user = user or find_most_connected_account(friend_lists)
    return from_friends.recommend_from_friends(
        friend_lists, owned_games, get_catalog_entries(game_details, "name"), user, k
    )


def recommend_from_friends_all(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """For each user, recommend the games their friends play most."""
    ranked = from_friends.friend_favourites(
        *load_edges_and_libraries(spark, data_dir, repeats_count=True), k
    )
    enriched = join_catalog(
        ranked, get_catalog_entries(read_input(spark, data_dir, "game_details"), "name")
    )
    return enriched.select(
        "steamid", "rank", "steam_appid", col("name").alias("game_name"), "play_time"
    )


def recommend_unowned_from_friends(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """For each user, recommend the games their friends play most, excluding games the user already owns."""
    return from_friends.unowned_from_friends(
        *load_edges_and_libraries(spark, data_dir, repeats_count=False), k
    )


def recommend_list_exposure(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Compare each game's friend-based recommendation count with its player count to reveal bias and coverage gaps."""
    edges, packed_libraries = load_edges_and_libraries(
        spark, data_dir, repeats_count=False
    )
    return evaluation.compute_exposure(
        from_friends.unowned_from_friends(edges, packed_libraries, k),
        libraries.count_owners_and_players(packed_libraries),
    )


def _rank_played_games(packed_libraries: DataFrame) -> DataFrame:
    """Rank all played games globally by total playtime."""
    return popular.rank_by_playtime(
        libraries.sum_playtime_by_game(
            libraries.filter_positive_playtime(
                libraries.explode_packed_libraries(packed_libraries)
            )
        )
    )


def recommend_with_fallback(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Return friend-based recommendations for every indexed user, padded to ``k`` with popular unowned games."""
    edges, packed_libraries = load_edges_and_libraries(
        spark, data_dir, repeats_count=False
    )
    friend_recs = materialize(
        from_friends.unowned_from_friends(edges, packed_libraries, k).select(
            "steamid", "rank", "appid"
        )
    )
    accounts = (
        read_input(spark, data_dir, "user_index")
        .select(col("user_id").alias("steamid"))
        .distinct()
    )
    recommendations = popular.with_fallback(
        accounts,
        friend_recs,
        libraries.get_owned_sets(packed_libraries),
        _rank_played_games(packed_libraries),
        k,
    )
    return recommendations.withColumnRenamed("steamid", "user_id")


def recommend_evaluate_new_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rates for popularity and friend-based recommendations against the games users later acquired."""
    friend_lists, responses = read_inputs(
        spark, data_dir, "friend_lists", "api_responses"
    )
    packed_libraries = materialize(_read_packed_libraries(spark, data_dir))
    acquisitions = materialize(
        evaluation.find_acquisitions(
            libraries.get_owned_sets(packed_libraries), get_latest_libraries(responses)
        )
    )
    fallback_users = acquisitions.select(
        "steamid", lit(0).alias("taken"), col("owned").alias("barred")
    )
    edges = materialize_friend_edges(
        materialize(
            salted_join(friend_lists, acquisitions.select("steamid"), "steamid", "semi")
        )
    )
    recs_by_strategy = {
        "friends": from_friends.unowned_from_friends(edges, packed_libraries),
        "popular": popular.get_fallback_recommendations(
            fallback_users, _rank_played_games(packed_libraries)
        ),
    }
    return evaluation.compute_hit_rates(acquisitions, recs_by_strategy)


def similar_games_by_players(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Find each game's most similar games by player overlap."""
    return similarity.similar_by_players(
        materialize(_read_packed_libraries(spark, data_dir)), k
    )


def similar_games_by_description(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Find each game's most similar games by description, which also covers cold-start games with no players."""
    catalog = get_catalog_entries(
        read_input(spark, data_dir, "game_details"), "detailed_description", dedupe=True
    )
    return similarity.similar_by_description(catalog, k)


def recommend_item_based(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """For each user, recommend the unowned games with the highest player overlap with the games they play."""
    packed_libraries = materialize(_read_packed_libraries(spark, data_dir))
    return similarity.recommend_by_item_similarity(
        packed_libraries, similarity.similar_by_players(packed_libraries), k
    )


def recommend_content_based(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """For each user, recommend the unowned games whose genres and developers best match the games they play."""
    owned_games, game_details = read_inputs(
        spark, data_dir, "owned_games", "game_details"
    )
    catalog = get_catalog_entries(game_details, "genres", "developers", dedupe=True)
    return similarity.recommend_by_content(
        materialize(libraries.pack_max_playtime(owned_games)), catalog, k
    )


def approx_similar_players(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.7,
    min_games: int = 10,
    bands: int = NUM_BANDS,
    hashes: int = HASHES_PER_BAND,
) -> DataFrame:
    """Find account pairs with near-duplicate libraries, indicating similar players or one person's second account."""
    owned_sets = libraries.get_owned_sets(
        _read_packed_libraries(spark, data_dir)
    ).filter(size("owned") >= min_games)
    item_sets = owned_sets.select("steamid", sort_array("owned")).toDF(
        "set_id", "items"
    )
    pairs = find_similar_sets(item_sets, threshold, bands, hashes)
    return pairs.toDF("steamid", "other_steamid", "shared", "jaccard")
