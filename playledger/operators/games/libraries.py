"""Game ownership and playtime operators.

Plays are rows of ``(steamid, appid, minutes)``. Packed libraries have one row per account, with a ``games`` array.
Arrays are shuffled whole, which is much cheaper than shuffling exploded rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from playledger.functions.columns import let, with_computed_columns
from playledger.operators.ranking import top_per_group
from playledger.operators.skew import HotKeys

PACKED_GAMES_TYPE = "ARRAY<STRUCT<appid: BIGINT, minutes: BIGINT>>"

# Approximate number of games per library.
LIBRARY_SIZE = 25

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 1000


def _project_game_fields(playtime_field: str) -> Column:
    """Project ``games`` to ``appid`` and ``minutes`` so that the other nested fields are pruned from the scan."""
    return arrays_zip(
        col("games.appid").alias("appid"),
        col(f"games.{playtime_field}").alias("minutes"),
    )


def flatten_plays(
    libraries: DataFrame, playtime_field: str = "playtime_forever"
) -> DataFrame:
    """Explode libraries into one play per element with a non-null ``appid``, keeping duplicates."""
    return libraries.select(
        "steamid", inline(_project_game_fields(playtime_field))
    ).filter(col("appid").isNotNull())


def _drop_null_appids(games: Column) -> Column:
    return F.filter(games, lambda game: game["appid"].isNotNull())


def pack_games() -> Column:
    """Convert a library's ``games`` to the packed format, keeping duplicates."""
    return _drop_null_appids(_project_game_fields("playtime_forever"))


def once_each(games: Column) -> Column:
    """Deduplicate packed ``games`` by ``appid``, keeping the element with the most minutes."""

    def deduplicate_sorted(sorted_games: Column) -> Column:
        return F.filter(
            sorted_games,
            lambda game, index: ~game["appid"].eqNullSafe(
                get(sorted_games, index - 1)["appid"]
            ),
        )

    has_duplicates = size(array_distinct(games["appid"])) < size(games)
    return when(
        has_duplicates, let(sort_array(games, asc=False), deduplicate_sorted)
    ).otherwise(games)


def filter_played_games(games: Column) -> Column:
    """Filter packed ``games`` to those with positive playtime."""
    return F.filter(games, lambda game: game["minutes"] > 0)


def _merge_by_account(
    libraries: DataFrame, playtime_field: str, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Concatenate each account's game arrays. Hot keys are pre-aggregated by game to spread the work across tasks."""
    regular_rows, hot_rows = HotKeys(libraries, "steamid", LIBRARY_SIZE).separate(
        libraries.dropna(subset="steamid")
    )
    game_lists = regular_rows.select(
        "steamid", _project_game_fields(playtime_field).alias("games")
    )
    if hot_rows is not None:
        pre_aggregated = (
            flatten_plays(hot_rows, playtime_field)
            .groupBy("steamid", "appid")
            .agg(agg_func("minutes").alias("minutes"))
        )
        game_lists = game_lists.union(
            pre_aggregated.select("steamid", array(struct("appid", "minutes")))
        )
    merged = (
        game_lists.repartition("steamid")
        .groupBy("steamid")
        .agg(collect_list("games").alias("games"))
    )
    return with_computed_columns(merged, games=_drop_null_appids(flatten("games")))


def pack_total_playtime(libraries: DataFrame) -> DataFrame:
    """Pack libraries, preserving total playtime. A game may have several elements, which sum to its total."""
    return _merge_by_account(libraries, "playtime_forever", F.sum)


def pack_max_playtime(
    libraries: DataFrame, playtime_field: str = "playtime_forever"
) -> DataFrame:
    """Pack libraries and deduplicate their games, keeping the maximum playtime of each."""
    return with_computed_columns(
        _merge_by_account(libraries, playtime_field, F.max),
        games=once_each(col("games")),
    )


def explode_packed_libraries(packed: DataFrame) -> DataFrame:
    """Explode packed libraries into plays."""
    return packed.select("*", inline("games")).drop("games")


def filter_positive_playtime(plays: DataFrame) -> DataFrame:
    """Return the plays with positive playtime."""
    return plays.filter(col("minutes") > 0)


def get_owned_sets(packed: DataFrame) -> DataFrame:
    """Return each account's ``owned`` game ids, including unplayed games."""
    return packed.select("steamid", col("games.appid").alias("owned"))


def get_favourite_games(libraries: DataFrame) -> DataFrame:
    """Return the most played ``appid`` of each account with any playtime, breaking ties by smaller id."""
    games = filter_played_games(pack_games())
    sort_keys = transform(
        games, lambda game: struct(-game["minutes"], game["appid"].alias("id"))
    )
    best_per_row = (
        with_computed_columns(libraries, best=array_min(sort_keys))
        .select("steamid", "best")
        .dropna()
    )
    return top_per_group(best_per_row, ["steamid"], ["best"], 1).select(
        "steamid", col("best.id").alias("appid")
    )


def sum_playtime_by_game(plays: DataFrame) -> DataFrame:
    """Return the total ``play_time`` of each game."""
    return plays.groupBy("appid").agg(F.sum("minutes").alias("play_time"))


def count_owners_and_players(packed: DataFrame) -> DataFrame:
    """Count the ``owners`` and ``players`` of each game."""
    counts = [count("*").alias("owners"), count_if(col("minutes") > 0).alias("players")]
    return explode_packed_libraries(packed).groupBy("appid").agg(*counts)


def compute_game_totals(libraries: DataFrame) -> DataFrame:
    """Compute each game's total ``play_time``, including duplicates, and its distinct ``owners`` and ``players``."""
    totals = sum_playtime_by_game(flatten_plays(libraries)).join(
        count_owners_and_players(pack_max_playtime(libraries)), "appid"
    )
    return totals.withColumnRenamed("appid", "game_id")


def compute_ownership_changes(
    stored_libraries: DataFrame, latest_libraries: DataFrame
) -> DataFrame:
    """Count the owners each game ``gained``, ``lost`` and ``kept`` between the stored and latest libraries.

    ``minutes_added`` sums their playtime increases. Only accounts with a game list on both sides are compared.
    """
    stored_packed = pack_max_playtime(
        stored_libraries.filter(col("games").isNotNull())
    ).toDF("steamid", "earlier")
    joined = stored_packed.join(
        latest_libraries.select("steamid", pack_games().alias("later")).hint("merge"),
        "steamid",
    )
    plays = explode_packed_libraries(
        joined.selectExpr(
            "steamid", "stack(2, false, earlier, true, later) AS (is_later, games)"
        )
    )
    minutes = greatest("minutes", lit(0))
    playtime_pairs = plays.groupBy("steamid", "appid").agg(
        F.max(when(~col("is_later"), minutes)).alias("old"),
        F.max(when(col("is_later"), minutes)).alias("new"),
    )
    return playtime_pairs.groupBy("appid").agg(
        count_if(isnull("old")).alias("gained"),
        count_if(isnull("new")).alias("lost"),
        count_if(isnotnull("old") & isnotnull("new")).alias("kept"),
        F.sum(greatest(col("new") - zeroifnull("old"), lit(0))).alias("minutes_added"),
    )


def compute_playtime_quantiles(packed: DataFrame) -> DataFrame:
    """Compute each game's player count and playtime quantiles, using mergeable sketches with a 0.1% rank error."""
    quantiles = percentile_approx(
        "minutes", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_columns = [
        quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return (
        filter_positive_playtime(explode_packed_libraries(packed))
        .groupBy("appid")
        .agg(count("*").alias("players"), *quantile_columns)
    )
