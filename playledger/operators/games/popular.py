"""Popularity rankings (global, by country and by genre) and fallbacks for short personalized recommendation lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    nullif,
    posexplode,
    sequence,
    size,
)

from playledger.operators.games.catalog import genre_names
from playledger.operators.games.libraries import (
    flatten_plays,
    sum_playtime_by_game,
    pack_max_playtime,
    filter_positive_playtime,
    explode_packed_libraries,
)
from playledger.operators.ordering import assign_row_numbers
from playledger.operators.ranking import LIST_LENGTH, top_per_group
from playledger.operators.skew import join_dimension


def get_top_games(totals: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``k`` games by ``play_time``, breaking ties by smaller id."""
    return totals.orderBy(desc("play_time"), "appid").limit(k)


def get_top_games_with_catalog(
    totals: DataFrame, catalog: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Join the top ``k`` games to the catalog. Games without an entry are dropped and not replaced."""
    return catalog.join(broadcast(get_top_games(totals, k)), "appid")


def recommend_popular(
    libraries: DataFrame, catalog: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the global top games, most played first. ``rank`` holds total minutes, as the dashboard expects."""
    top_games = get_top_games_with_catalog(
        sum_playtime_by_game(flatten_plays(libraries)), catalog, k
    ).orderBy(desc("play_time"), "appid")
    return top_games.select(
        "name",
        col("play_time").alias("rank"),
        col("appid").alias("steam_appid"),
        "header_image",
    )


def rank_by_playtime(totals: DataFrame) -> DataFrame:
    """Assign each game a 1-based ``position`` by descending ``play_time``."""
    return assign_row_numbers(
        totals, [desc("play_time"), "appid"], "position", start=1
    )[0]


def popular_by_country(
    packed: DataFrame, profiles: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the most played games per country. Accounts without a country are grouped under ``unknown``."""
    country = coalesce(nullif("loccountrycode", lit("")), lit("unknown"))
    totals = (
        filter_positive_playtime(
            explode_packed_libraries(
                packed.join(profiles, "steamid", "left").select(
                    country.alias("country"), "games"
                )
            )
        )
        .groupBy("country", "appid")
        .agg(F.sum("minutes").alias("play_time"), count("*").alias("players"))
    )
    ranked = top_per_group(totals, ["country"], [desc("play_time"), "appid"], k)
    return ranked.select("country", "rank", "appid", "play_time", "players")


def trending_by_genre(
    recent_activity: DataFrame, catalog: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each genre's top games by playtime in the last two weeks. A game counts fully in each of its genres."""
    totals = (
        filter_positive_playtime(
            explode_packed_libraries(
                pack_max_playtime(recent_activity, "playtime_2weeks")
            )
        )
        .groupBy("appid")
        .agg(F.sum("minutes").alias("recent_minutes"), count("*").alias("players"))
    )
    totals_with_genre = totals.join(catalog, "appid").withColumn(
        "genre", explode(genre_names())
    )
    ranked = top_per_group(
        totals_with_genre, ["genre"], [desc("recent_minutes"), "appid"], k
    )
    return ranked.select("genre", "rank", "appid", "name", "recent_minutes", "players")


def get_fallback_recommendations(
    users: DataFrame, global_ranking: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the rows that pad each user's recommendations to ``k`` games, from the top of ``global_ranking``.

    ``users`` has one row per ``steamid``, with the number of existing recommendations in ``taken`` and the games to
    exclude in ``barred``. With n excluded games, the top n + k candidates are enough, so only those are considered.
    """
    excluded_games = users.filter(col("taken") < k).select(
        "steamid", "taken", explode_outer("barred").alias("appid")
    )
    excluded_positions = (
        join_dimension(
            excluded_games, global_ranking.select("appid", "position"), "appid", "left"
        )
        .groupBy("steamid", "taken")
        .agg(collect_set("position").alias("skipped"))
    )
    candidate_positions = array_except(
        sequence(lit(1).cast("bigint"), size("skipped") + k), "skipped"
    )
    selected_positions = posexplode(
        F.slice(candidate_positions, 1, k - col("taken"))
    ).alias("index", "position")
    games = join_dimension(
        excluded_positions.select("steamid", "taken", selected_positions),
        global_ranking.select("position", "appid"),
        "position",
    )
    return games.select(
        "steamid", (col("taken") + col("index") + 1).alias("rank"), "appid"
    )


def with_fallback(
    accounts: DataFrame,
    friend_recommendations: DataFrame,
    owned: DataFrame,
    global_ranking: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Pad each account's ``friend_recommendations`` to ``k`` with the most popular games it does not own."""
    recommended_by_account = friend_recommendations.groupBy("steamid").agg(
        collect_list("appid").alias("picked")
    )
    recommended_games, owned_games = (
        coalesce(name, array()) for name in ("picked", "owned")
    )
    users = (
        accounts.join(recommended_by_account, "steamid", "left")
        .join(owned, "steamid", "left")
        .select(
            "steamid",
            size(recommended_games).alias("taken"),
            concat(recommended_games, owned_games).alias("barred"),
        )
    )
    personalized = friend_recommendations.join(accounts, "steamid", "semi").select(
        "steamid", "rank", "appid", lit("friends").alias("source")
    )
    return personalized.union(
        get_fallback_recommendations(users, global_ranking, k).withColumn(
            "source", lit("popular")
        )
    )
