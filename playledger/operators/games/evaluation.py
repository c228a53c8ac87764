"""Offline recommender evaluation: hit rates on held-out or newly acquired games, and exposure per game."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from playledger.operators.games.factors import FactorSettings, fit_factors
from playledger.operators.nearest import DotProduct, best_matches
from playledger.operators.ranking import LIST_LENGTH
from playledger.workspace import run_concurrently, materialize, materialize_with_metrics

MIN_GAMES_FOR_HOLDOUT = 3
CUTOFFS = (1, 5, 10)


@dataclass(frozen=True)
class Holdout:
    """A leave-one-out split into ``training`` triples and ``size`` evaluation ``users``.

    Each evaluation user has a ``held_game`` and a list of games to exclude from recommendations.
    """

    training: DataFrame
    users: DataFrame
    size: int

    @classmethod
    def of(cls, triples: DataFrame) -> "Holdout":
        """Hold out one game per user with enough games. It is chosen by total playtime, so the split is deterministic."""
        triples = materialize(triples)
        histories = triples.groupBy("user_idx").agg(
            sort_array(collect_set("game_id")).alias("games"),
            F.sum("playtime").alias("minutes"),
        )
        held_out_game = col("games")[(col("minutes") % F.size("games")).cast("int")]
        training_games = array_except("games", array(held_out_game))
        eligible = histories.filter(F.size("games") >= MIN_GAMES_FOR_HOLDOUT)
        users, metrics = materialize_with_metrics(
            eligible.select(
                "user_idx",
                held_out_game.alias("held_game"),
                training_games.alias("exclude"),
            )
        )
        held_out_pairs = users.select("user_idx", col("held_game").alias("game_id"))
        return cls(
            materialize(triples.join(held_out_pairs, ["user_idx", "game_id"], "anti")),
            users,
            metrics["rows"],
        )

    def model_hits(self, settings: FactorSettings, k: int = LIST_LENGTH) -> DataFrame:
        """Fit a model and return the users whose held-out game is in their top ``k``, with its ``rank``."""
        model = fit_factors(self.training, settings)
        recommendations = model.recommend(model.users.join(self.users, "user_idx"), k)
        return recommendations.filter(col("game_id") == col("held_game")).select(
            "user_idx", "rank"
        )

    def popularity_hits(self, k: int = LIST_LENGTH) -> DataFrame:
        """Return the top-``k`` hits of the popularity baseline, a model whose only factor is a game's user count."""
        popularity_vector = array(count_distinct("user_idx")).alias("vector")
        games = self.training.groupBy(col("game_id").alias("item")).agg(
            popularity_vector
        )
        recommendations = best_matches(
            self.users.withColumn("vector", array(lit(1))), games, DotProduct, k
        )
        return recommendations.filter(col("item") == col("held_game")).select(
            "user_idx", "rank"
        )


def compare_with_popularity(
    holdout: Holdout, settings: FactorSettings = FactorSettings()
) -> DataFrame:
    """Return each user's held-out game with its popularity and model ranks, or null where it was not recommended."""
    return (
        holdout.users.select("user_idx", "held_game")
        .join(
            holdout.popularity_hits().toDF("user_idx", "popular_rank"),
            "user_idx",
            "left",
        )
        .join(
            holdout.model_hits(settings).toDF("user_idx", "model_rank"),
            "user_idx",
            "left",
        )
    )


def compare_hyperparameters(
    holdout: Holdout, candidates: Sequence[FactorSettings]
) -> DataFrame:
    """Evaluate one model per candidate. The best has the most hits, with ties broken by smaller rank, then alpha."""

    def evaluate_candidate(settings: FactorSettings) -> tuple[int, int, float]:
        return (
            holdout.model_hits(settings).count(),
            settings.rank,
            float(settings.alpha),
        )

    spark = holdout.users.sparkSession
    num_users = holdout.size
    results = run_concurrently(
        spark, [partial(evaluate_candidate, settings) for settings in candidates]
    )
    results.sort(key=lambda result: (-result[0], *result[1:]))
    rows = [
        (
            rank,
            alpha,
            num_users,
            hits,
            hits / num_users if num_users else None,
            index == 0,
        )
        for index, (hits, rank, alpha) in enumerate(results)
    ]
    schema = "factor_rank INT, alpha DOUBLE, users BIGINT, hits BIGINT, hit_rate DOUBLE, is_best BOOLEAN"
    return spark.createDataFrame(rows, schema)


def find_acquisitions(owned: DataFrame, latest_libraries: DataFrame) -> DataFrame:
    """Return the accounts that already ``owned`` at least one game and have ``new`` games in ``latest_libraries``."""
    new_games = array_except(array_compact("games.appid"), "owned")
    joined = latest_libraries.join(owned.filter(F.size("owned") > 0), "steamid")
    return joined.select("steamid", "owned", new_games.alias("new")).filter(
        F.size("new") > 0
    )


def compute_hit_rates(
    acquisitions: DataFrame,
    recommendations: Mapping[str, DataFrame],
    cutoffs: Sequence[int] = CUTOFFS,
) -> DataFrame:
    """Compute hit rate and mean reciprocal rank (MRR) on newly acquired games for each method and cutoff ``k``."""

    def build_metrics_at_k(k: int) -> Column:
        is_hit = col("first_hit") <= k
        num_users = count("*")
        return struct(
            lit(k).alias("k"),
            num_users.alias("users"),
            count_if(is_hit).alias("hits"),
            try_divide(count_if(is_hit), num_users).alias("hit_rate"),
            avg(when(is_hit, 1 / col("first_hit")).otherwise(0.0)).alias("mrr"),
        )

    def evaluate_method(method: str) -> DataFrame:
        hits = (
            recommendations[method]
            .join(acquisitions, "steamid")
            .filter(array_contains("new", col("appid")))
        )
        first_hits = hits.groupBy("steamid").agg(F.min("rank").alias("first_hit"))
        summary = acquisitions.join(first_hits, "steamid", "left").agg(
            array(*map(build_metrics_at_k, cutoffs)).alias("rates")
        )
        return summary.select(lit(method).alias("method"), inline("rates"))

    return reduce(DataFrame.union, map(evaluate_method, recommendations))


def compute_exposure(
    recommendations: DataFrame, audience_counts: DataFrame
) -> DataFrame:
    """Compute how often each played game is recommended: in total, at rank 1, and per player."""
    top_rank_count = count_if(col("rank") == 1).alias("first_places")
    exposure_counts = recommendations.groupBy("appid").agg(
        count("*").alias("lists"), top_rank_count
    )
    games = (
        audience_counts.filter(col("players") > 0)
        .select("appid", "players")
        .join(exposure_counts, "appid", "left")
        .fillna(0)
    )
    return games.withColumn("lists_per_player", col("lists") / col("players"))
