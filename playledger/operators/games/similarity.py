"""Item-item similarity by shared players or content, and the recommenders built on it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    ln,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    sqrt,
    stack,
    struct,
    transform,
)

from playledger.operators.cooccurrence import count_cooccurrences
from playledger.operators.games.catalog import genre_names
from playledger.operators.games.libraries import (
    filter_played_games,
    get_owned_sets,
    filter_positive_playtime,
    explode_packed_libraries,
)
from playledger.operators.nearest import TermCosine, best_matches
from playledger.operators.ranking import LIST_LENGTH, quantize_score, top_per_group
from playledger.operators.skew import (
    join_dimension,
    broadcast_or_salted_join,
    can_broadcast,
    salted_join,
    materialize_with_size,
)
from playledger.operators.tallies import all_totals, mentions, offers, top_totals
from playledger.workspace import materialize, materialize_with_metrics, get_task_count

MIN_SHARED_PLAYERS = 2


def similar_by_players(
    packed: DataFrame, k: int = LIST_LENGTH, min_shared: int = MIN_SHARED_PLAYERS
) -> DataFrame:
    """Return each game's nearest neighbours by cosine similarity of player sets. ``packed`` is read more than once.

    Player counts are computed separately, so pairs stream from their tiles into the ranking without being materialized.
    """
    item_sets = packed.select(
        "steamid", filter_played_games(col("games"))["appid"]
    ).toDF("set_id", "items")
    player_counts, size_bytes = materialize_with_size(
        item_sets.select(explode("items"))
        .groupBy("col")
        .count()
        .toDF("item", "players")
    )
    player_counts = player_counts.hint(
        "broadcast" if can_broadcast(player_counts, size_bytes) else "merge"
    )
    similarity = col("shared") / sqrt(
        col("players").cast("double") * col("other_players")
    )
    pairs = (
        count_cooccurrences(item_sets)
        .filter((col("shared") >= min_shared) & (col("item") != col("other_item")))
        .join(player_counts, "item")
        .join(player_counts.toDF("other_item", "other_players"), "other_item")
        .select(
            stack(lit(2), "item", "other_item", "other_item", "item").alias(
                "appid", "other_appid"
            ),
            "shared",
            similarity.alias("similarity"),
        )
    )
    ranked = top_per_group(
        pairs, ["appid"], [quantize_score("similarity").desc(), "other_appid"], k
    )
    return ranked.select("appid", "rank", "other_appid", "shared", "similarity")


def recommend_by_item_similarity(
    packed: DataFrame, similarities: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend each user's top unowned games, scored by summed similarity over the neighbours of their played games."""
    neighbour = struct("other_appid", "similarity")
    neighbours, size_bytes = materialize_with_size(
        similarities.groupBy("appid").agg(collect_list(neighbour).alias("partners"))
    )
    array_type = neighbours.schema["partners"].dataType.simpleString()
    neighbour_lookup = None
    if size_bytes and can_broadcast(neighbours, size_bytes):
        contributions = mentions(
            packed, "steamid", filter_played_games(col("games")).cast(array_type)
        )
        neighbour_lookup = neighbours.toArrow()
    else:
        contributions = offers(
            salted_join(
                filter_positive_playtime(explode_packed_libraries(packed)),
                neighbours,
                "appid",
            ),
            "steamid",
            col("partners"),
        )
    exclusions = offers(packed, "steamid", col("games").cast(array_type), veto=True)
    ranked = top_totals(contributions.union(exclusions), k, neighbour_lookup)
    return ranked.toDF("steamid", "rank", "appid", "score", "votes")


def build_description_vectors(catalog: DataFrame) -> DataFrame:
    """Build a TF-IDF ``vector`` from each game's full description, with HTML tags stripped."""
    text = regexp_replace("detailed_description", "<[^>]*+>", " ")
    tokens = (
        materialize(catalog)
        .repartition(get_task_count(catalog.sparkSession), "appid")
        .select(
            "appid",
            posexplode(regexp_extract_all(text, lit("[A-Za-z0-9]+"), 0)).alias(
                "place", "word"
            ),
        )
    )
    term_counts, metrics = materialize_with_metrics(
        tokens.groupBy("appid", lower("word").alias("term")).agg(
            count("*").alias("occurrences"), F.min("place").alias("place")
        ),
        games=count_if(col("place") == 0),
    )
    idf = (
        term_counts.groupBy("term")
        .agg(ln(metrics["games"] / count("*")).alias("rarity"))
        .filter(col("rarity") > 0)
    )
    weighted_term = struct("term", (col("occurrences") * col("rarity")).alias("weight"))
    counts_with_idf = join_dimension(term_counts, idf, "term")
    return counts_with_idf.groupBy("appid").agg(
        sort_array(collect_list(weighted_term)).alias("vector")
    )


def similar_by_description(catalog: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return each game's nearest neighbours by cosine similarity of descriptions. Requires one entry per game."""
    vectors = materialize(
        build_description_vectors(catalog).repartition(
            get_task_count(catalog.sparkSession), "appid"
        )
    )
    queries = vectors.withColumn("exclude", array("appid"))
    items = vectors.withColumnRenamed("appid", "item")
    return best_matches(queries, items, TermCosine, k).toDF(
        "appid", "rank", "other_appid", "similarity"
    )


def extract_game_keywords(catalog: DataFrame) -> DataFrame:
    """Extract each game's genres and developers as distinct ``keywords``, prefixed by type to avoid collisions."""
    genres = transform(genre_names(), lambda name: concat(lit("genre:"), name))
    developers = transform(
        array_compact("developers"), lambda name: concat(lit("developer:"), name)
    )
    keywords = array_union(coalesce(genres, array()), coalesce(developers, array()))
    return catalog.select("appid", keywords.alias("keywords"))


def recommend_by_content(
    packed: DataFrame, catalog: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend each user's top unowned games by keyword cosine similarity to the games they have played."""
    vector = transform(
        "keywords", lambda term: struct(term.alias("term"), lit(1.0).alias("weight"))
    )
    game_vectors, size_bytes = materialize_with_size(
        extract_game_keywords(catalog).select("appid", vector.alias("vector"))
    )
    played_vectors = offers(
        broadcast_or_salted_join(
            filter_positive_playtime(explode_packed_libraries(packed)),
            game_vectors,
            size_bytes,
            "appid",
        ),
        "steamid",
        col("vector"),
    )
    user_vectors = (
        all_totals(played_vectors)
        .join(get_owned_sets(packed), "steamid")
        .toDF("steamid", "vector", "exclude")
    )
    return best_matches(
        user_vectors, game_vectors.toDF("item", "vector"), TermCosine, k
    ).withColumnRenamed("item", "appid")


def reciprocal_rank_fusion(
    content: DataFrame, model: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Merge two ranked lists per user into one, scoring each game by the sum of 1 / rank over the lists."""
    from_content = content.select(
        "steamid", "appid", "rank", col("rank").alias("content_rank")
    )
    from_model = model.select(
        "steamid", "appid", "rank", col("rank").alias("model_rank")
    )
    rank_columns = [F.max(name).alias(name) for name in ("content_rank", "model_rank")]
    merged = (
        from_content.unionByName(from_model, allowMissingColumns=True)
        .repartition("steamid")
        .groupBy("steamid", "appid")
        .agg(F.sum(1 / col("rank")).alias("score"), *rank_columns)
    )
    ranked = top_per_group(
        merged, ["steamid"], [quantize_score("score").desc(), "appid"], k
    )
    return ranked.select(
        "steamid", "rank", "appid", "score", "content_rank", "model_rank"
    )
