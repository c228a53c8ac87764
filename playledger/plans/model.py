"""Jobs that train, apply and evaluate player preference models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playledger.operators.games import (
    evaluation,
    factors,
    libraries,
    segments,
    similarity,
)
from playledger.operators.games.catalog import get_catalog_entries
from playledger.operators.games.factors import FactorModel, FactorSettings, fit_factors
from playledger.operators.ranking import LIST_LENGTH
from playledger.sources import files
from playledger.sources.inputs import read_input, read_inputs
from playledger.sources.jsonl import write_jsonl
from playledger.workspace import run_concurrently, materialize, resolve_output_folder


def training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the (user, game, lifetime minutes) triples used to train the factor model."""
    return factors.training_triples(
        *read_inputs(spark, data_dir, "recent_games", "user_index")
    )


def load_or_train_model(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> FactorModel:
    """Load the model saved to ``output_dir`` by :func:`model_fit_factors`, training it first if none exists."""
    folder = f"{resolve_output_folder(spark, output_dir)}/factor_model"
    if not files.last_complete_folder(spark, folder):
        fit_factors(training_triples(spark, data_dir)).save(folder)
    return FactorModel.load(spark, folder)


def _get_model(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> FactorModel:
    """Return the saved model if ``output_dir`` is given; otherwise train one without saving it."""
    return (
        load_or_train_model(spark, data_dir, output_dir)
        if output_dir
        else fit_factors(training_triples(spark, data_dir))
    )


def model_fit_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the factor model, and return each user and game factor vector with its observation count."""
    triples = training_triples(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/factor_model"
    fit_factors(triples).save(folder)
    model = FactorModel.load(spark, folder)
    users, games = (
        triples.groupBy(key)
        .count()
        .join(vectors, key)
        .select(lit(kind), key, "count", "factors")
        for kind, key, vectors in (
            ("user", "user_idx", model.users),
            ("game", "game_id", model.games),
        )
    )
    return users.union(games).toDF("kind", "id", "observations", "factors")


def model_recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend the top ``k`` games for every user in the model and write the rankings as JSON Lines."""
    ranked = _get_model(spark, data_dir, output_dir).recommend(k=k)
    ranked = materialize(ranked.withColumn("rank", col("rank").cast("bigint")))
    path = f"{resolve_output_folder(spark, output_dir)}/ranked_games"
    write_jsonl(ranked.select("user_idx", "game_id", "rank"), path, replace=True)
    return ranked


def model_recommend_chosen_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    users: DataFrame | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Recommend games with the saved model for each ``user_id`` in ``users`` (default: all crawled accounts)."""
    if users is None:
        users = read_input(spark, data_dir, "api_responses").select(
            col("steamid").alias("user_id")
        )
    model = load_or_train_model(spark, data_dir, output_dir)
    user_indices = read_input(spark, data_dir, "user_index").join(
        users.select("user_id").distinct(), "user_id", "semi"
    )
    ranked = model.recommend(model.users.join(user_indices, "user_idx"), k)
    return ranked.select(
        "user_idx", col("rank").cast("bigint"), "user_id", "game_id", "score"
    )


def model_holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out one game per user and compare its rank under the factor model and a popularity baseline."""
    return evaluation.compare_with_popularity(
        evaluation.Holdout.of(training_triples(spark, data_dir))
    )


def model_tune_settings(
    spark: SparkSession,
    data_dir: str,
    ranks: Sequence[int] = (5, 10, 20),
    alphas: Sequence[float] = (0.01, 1.0),
) -> DataFrame:
    """Run a grid search over rank and confidence weight, and flag the model with the most holdout hits."""
    param_grid = [
        FactorSettings(rank=rank, alpha=alpha) for rank in ranks for alpha in alphas
    ]
    return evaluation.compare_hyperparameters(
        evaluation.Holdout.of(training_triples(spark, data_dir)), param_grid
    )


def similar_games_by_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Find each game's nearest neighbours in the latent factor space."""
    triples = training_triples(spark, data_dir)
    catalog = get_catalog_entries(read_input(spark, data_dir, "game_details"), "genres")
    return factors.similar_by_factors(
        _get_model(spark, data_dir, output_dir), triples, catalog, k
    )


def recommend_hybrid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Merge collaborative and content-based recommendations by rank fusion, covering users found in only one source."""
    user_index, owned_games, game_details = read_inputs(
        spark, data_dir, "user_index", "owned_games", "game_details"
    )
    tasks = [
        lambda: _get_model(spark, data_dir, output_dir),
        lambda: materialize(libraries.pack_max_playtime(owned_games)),
    ]
    model, packed_libraries = run_concurrently(spark, tasks)
    exclusions = libraries.get_owned_sets(packed_libraries).withColumnRenamed(
        "owned", "exclude"
    )
    model_recs = model.recommend(
        model.accounts(user_index).drop("user_idx").join(exclusions, "steamid", "left"),
        k,
    )
    content_recs = similarity.recommend_by_content(
        packed_libraries,
        get_catalog_entries(game_details, "genres", "developers", dedupe=True),
        k,
    )
    return similarity.reciprocal_rank_fusion(
        content_recs, model_recs.withColumnRenamed("game_id", "appid"), k
    )


def player_segments(
    spark: SparkSession, data_dir: str, count: int = segments.NUM_SEGMENTS
) -> DataFrame:
    """Cluster players into segments by their playtime distribution across genres."""
    owned_games, game_details = read_inputs(
        spark, data_dir, "owned_games", "game_details"
    )
    plays = libraries.filter_positive_playtime(
        libraries.explode_packed_libraries(libraries.pack_max_playtime(owned_games))
    )
    profiles = segments.build_genre_profiles(
        plays, get_catalog_entries(game_details, "genres", dedupe=True)
    )
    return segments.segment_players(profiles, count)
