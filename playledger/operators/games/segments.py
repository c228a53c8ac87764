"""Player segmentation by genre preference."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, explode, expr, lit

from playledger.operators.games.catalog import genre_names
from playledger.operators.ordering import assign_row_numbers
from playledger.operators.skew import join_dimension
from playledger.workspace import materialize, materialize_with_metrics

NUM_SEGMENTS = 10

_SEED = 42


def build_genre_profiles(distinct_plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build each account's ``profile`` of playtime shares per genre, with the number of contributing ``games``."""
    game_genres = materialize(
        catalog.select("appid", explode(genre_names()).alias("genre"))
    )
    genre_index, num_genres = assign_row_numbers(
        game_genres.select("genre").distinct(), ["genre"], "slot"
    )
    games = (
        join_dimension(game_genres, genre_index, "genre")
        .groupBy("appid")
        .agg(collect_list("slot").alias("slots"))
    )
    genre_minutes_exprs = [
        f"if(array_contains(slots, {index}L), minutes / size(slots), 0D)"
        for index in range(num_genres)
    ]
    shares_sql = ", ".join(
        f"sum({minutes_expr}) / sum(minutes)" for minutes_expr in genre_minutes_exprs
    )
    plays = join_dimension(distinct_plays, games, "appid")
    return plays.groupBy("steamid").agg(
        count("*").alias("games"), expr(f"array({shares_sql})").alias("profile")
    )


def segment_players(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Assign each account a ``segment`` by k-means clustering of the profiles."""
    profiles, metrics = materialize_with_metrics(profiles)
    if not metrics["rows"]:
        return profiles.drop("profile").withColumn("segment", lit(0))
    features = profiles.withColumn("profile", array_to_vector("profile"))
    kmeans = KMeans(
        k=num_segments,
        seed=_SEED,
        tol=0.01,
        featuresCol="profile",
        predictionCol="segment",
    )
    return kmeans.fit(features).transform(features).drop("profile")
