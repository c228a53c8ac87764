"""The recommender's speed layer: incrementally update rankings, recommendations and factors from crawl replies."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from playledger.functions.columns import let
from playledger.operators.crawl.replies import (
    get_latest_libraries,
    get_latest_valid_replies,
    parse_recent,
)
from playledger.operators.games.factors import FactorModel
from playledger.operators.games.least_squares import (
    fold_in,
    gram,
    normal_equations,
    solution,
    start_vector,
)
from playledger.operators.games.libraries import (
    PACKED_GAMES_TYPE,
    pack_games,
    once_each,
    filter_played_games,
    explode_packed_libraries,
    pack_total_playtime,
)
from playledger.operators.games.lists import nest
from playledger.operators.games.popular import rank_by_playtime
from playledger.sources.keyed_table import KeyedTable
from playledger.sources.serving import ServingStore, publish
from playledger.streaming.batches import (
    DEFAULT_INTERVAL,
    MicroBatch,
    StreamingJob,
    start_foreach_batch,
)
from playledger.workspace import run_concurrently, materialize

RANKING_TABLE = "popular_ranking"
ACCOUNTS_PER_BUCKET = 100_000
ITERATIONS_PER_BATCH = 2

_SEED_WRITE_ID = "seed"
_RECOMMENDATIONS_SCHEMA = "steamid STRING, list ARRAY<STRUCT<rank: INT, appid: BIGINT, score: DOUBLE, known_games: BIGINT>>"
_PLAYER_STATE_SCHEMA = "steamid STRING, games ARRAY<STRUCT<appid: BIGINT, minutes: BIGINT, times: BIGINT>>, factors ARRAY<DOUBLE>"
_GAME_STATE_SCHEMA = "game_id BIGINT, observations BIGINT, products ARRAY<DOUBLE>, targets ARRAY<DOUBLE>, factors ARRAY<DOUBLE>"


def _build_signed_deltas(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Union the replaced rows in ``old_df`` (``sign`` -1) with their replacements in ``new_df`` (``sign`` 1)."""
    return old_df.withColumn("sign", lit(-1)).unionByName(
        new_df.withColumn("sign", lit(1))
    )


def _open_account_table(spark: SparkSession, folder: str, schema: str) -> KeyedTable:
    """Open a table bucketed by account, so a micro-batch reads only the buckets containing its accounts."""
    return KeyedTable(
        spark, folder, schema, ["steamid"], bucket_rows=ACCOUNTS_PER_BUCKET
    )


def _get_latest_recent_play(replies: DataFrame) -> DataFrame:
    """Return each account's latest recently played list as packed, deduplicated ``games`` with playtime."""
    games = let(filter_played_games(pack_games()), once_each)
    return get_latest_valid_replies(
        parse_recent(replies).withColumn("games", games), "games"
    )


def stream_popular_games(
    replies: DataFrame,
    initial_libraries: DataFrame,
    store: ServingStore,
    folder: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingJob:
    """Continuously publish the ranking of all games by playtime, seeded from ``initial_libraries``.

    Minutes are lifetime totals, so each batch adds its incoming libraries and subtracts the ones they replace.
    """
    spark = replies.sparkSession
    libraries = _open_account_table(
        spark, f"{folder}/libraries", f"steamid STRING, games {PACKED_GAMES_TYPE}"
    )
    totals = KeyedTable(
        spark,
        f"{folder}/totals",
        "appid BIGINT, play_time BIGINT, owners BIGINT",
        ["appid"],
    )

    def aggregate_by_game(deltas: DataFrame) -> DataFrame:
        play_time = F.sum(col("sign") * zeroifnull("minutes")).alias("play_time")
        return (
            deltas.select("sign", inline("games"))
            .groupBy("appid")
            .agg(play_time, F.sum("sign").alias("owners"))
        )

    def publish_ranking() -> None:
        publish(
            store,
            RANKING_TABLE,
            rank_by_playtime(totals.read().filter(col("owners") > 0).drop("owners")),
        )

    def process_batch(batch: MicroBatch) -> None:
        incoming = batch.rows.select("steamid", pack_games().alias("games"))
        write_id = batch.write_id
        game_deltas = aggregate_by_game(
            _build_signed_deltas(libraries.lookup(incoming, before=write_id), incoming)
        )
        previous_totals = totals.read(before=write_id).toDF(
            "appid", "earlier_play_time", "earlier_owners"
        )
        sums = {
            name: col(name) + zeroifnull(f"earlier_{name}")
            for name in ("play_time", "owners")
        }
        updated = game_deltas.join(previous_totals, "appid", "left").withColumns(sums)
        run_concurrently(
            spark,
            [
                lambda: totals.upsert(updated, write_id),
                lambda: libraries.upsert(incoming, write_id),
            ],
        )
        publish_ranking()

    if totals.is_new():
        libraries.upsert(pack_total_playtime(initial_libraries), _SEED_WRITE_ID)
        totals.upsert(
            aggregate_by_game(libraries.read().withColumn("sign", lit(1))),
            _SEED_WRITE_ID,
        )
    publish_ranking()
    query = start_foreach_batch(
        get_latest_libraries(replies), process_batch, f"{folder}/progress", interval
    )
    return StreamingJob((query,), lambda: store.read(RANKING_TABLE))


def stream_user_recommendations(
    replies: DataFrame,
    model: FactorModel,
    folder: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingJob:
    """Upsert recommendations for each crawled account by folding in its recent play against fixed game factors."""
    recommendations = KeyedTable(
        replies.sparkSession, f"{folder}/lists", _RECOMMENDATIONS_SCHEMA, ["steamid"]
    )

    def process_batch(batch: MicroBatch) -> None:
        users = fold_in(
            explode_packed_libraries(batch.rows), model.games, model.settings
        )
        ranked = model.recommend(users).select(
            "steamid", "rank", col("game_id").alias("appid"), "score", "known_games"
        )
        recommendations.upsert(
            nest(ranked, "steamid", batch.rows.select("steamid")), batch.write_id
        )

    query = start_foreach_batch(
        _get_latest_recent_play(replies), process_batch, f"{folder}/progress", interval
    )
    return StreamingJob(
        (query,), lambda: recommendations.read().select("steamid", inline("list"))
    )


class IncrementalFactorModel:
    """A factor model stored in ``folder`` and trained incrementally, without reprocessing historical play.

    Each game stores the normal-equation sums used to solve for its factors. A batch runs ``ITERATIONS_PER_BATCH``
    iterations of fitting its accounts to the current game factors, replacing their previous contributions to the sums,
    and re-solving the affected games. New games start from a seeded vector, so accounts with only new games contribute.
    """

    def __init__(
        self,
        model: FactorModel,
        interactions: DataFrame,
        user_index: DataFrame,
        folder: str,
    ):
        """Open the model, seeding it on first use from a batch ``model`` and its training ``interactions``."""
        self.spark = user_index.sparkSession
        self.settings = model.settings
        self.players = _open_account_table(
            self.spark, f"{folder}/players", _PLAYER_STATE_SCHEMA
        )
        self.games = KeyedTable(
            self.spark, f"{folder}/games", _GAME_STATE_SCHEMA, ["game_id"]
        )
        self._gram = KeyedTable(
            self.spark, f"{folder}/gram", "id BIGINT, products ARRAY<DOUBLE>", ["id"]
        )
        if self.games.is_new():
            self._seed(model, interactions, user_index)

    def _seed(
        self, model: FactorModel, interactions: DataFrame, user_index: DataFrame
    ) -> None:
        totals = F.sum("playtime").alias("minutes"), count("*").alias("times")
        plays = interactions.groupBy("user_idx", col("game_id").alias("appid")).agg(
            *totals
        )
        histories = nest(plays, "user_idx").withColumnRenamed("list", "games")
        self.players.upsert(
            model.accounts(user_index).join(histories, "user_idx"), _SEED_WRITE_ID
        )
        players = self.players.read().withColumn("sign", lit(1))
        self._store_gram(gram(players, self.settings.rank), _SEED_WRITE_ID)
        self.games.upsert(
            self._game_sums(players).join(model.games, "game_id"), _SEED_WRITE_ID
        )

    def _store_gram(self, gram_matrix: np.ndarray, write_id: str) -> None:
        self._gram.upsert(
            self.spark.range(0, 1, 1, 1).withColumn("products", lit(gram_matrix)),
            write_id,
        )

    def _game_sums(self, player_deltas: DataFrame) -> DataFrame:
        plays = player_deltas.select(
            "sign", "factors", inline("games")
        ).withColumnRenamed("appid", "game_id")
        return normal_equations(plays, "game_id", self.settings)

    def _solved_games(
        self, player_deltas: DataFrame, games: DataFrame, shared: np.ndarray
    ) -> DataFrame:
        """Apply ``player_deltas`` to the normal-equation sums in ``games`` and re-solve the affected games' factors."""
        previous_sums = games.select(
            "game_id", struct("observations", "products", "targets").alias("earlier")
        )
        sums = {
            name: coalesce(
                zip_with(name, f"earlier.{name}", lambda delta, total: delta + total),
                name,
            )
            for name in ("products", "targets")
        }
        sums["observations"] = col("observations") + zeroifnull("earlier.observations")
        updated = (
            self._game_sums(player_deltas)
            .join(previous_sums, "game_id", "left")
            .withColumns(sums)
            .drop("earlier")
        )
        return materialize(
            updated.withColumn("factors", solution(shared, self.settings))
        )

    def update(self, recent: DataFrame, write_id: str) -> None:
        """Update the model from one row of ``recent`` games per account. Replaying the last update is idempotent."""
        plays = explode_packed_libraries(recent)
        games = self.games.read(before=write_id)
        games_with_counts = transform(
            "games", lambda game: game.withField("times", lit(1).cast("bigint"))
        ).alias("games")
        previous_players = materialize(self.players.lookup(recent, before=write_id))
        previous_gram = np.array(self._gram.read(before=write_id).first().products)

        known_games = games.filter(col("observations") > 0).select("game_id", "factors")
        new_games = (
            plays.select(col("appid").alias("game_id"))
            .distinct()
            .join(known_games, "game_id", "anti")
        )
        game_factors = known_games.union(
            new_games.withColumn("factors", start_vector("game_id", self.settings))
        )
        for _ in range(ITERATIONS_PER_BATCH):
            player_factors = fold_in(plays, game_factors, self.settings).drop(
                "known_games"
            )
            players = materialize(
                recent.select("steamid", games_with_counts).join(
                    player_factors, "steamid", "left"
                )
            )
            player_deltas = _build_signed_deltas(previous_players, players).filter(
                "factors IS NOT NULL"
            )
            gram_matrix = previous_gram + gram(player_deltas, self.settings.rank)
            updated_games = self._solved_games(player_deltas, games, gram_matrix)
            game_factors = known_games.join(updated_games, "game_id", "anti").union(
                updated_games.select("game_id", "factors")
            )
        writes = [
            lambda: self.games.upsert(updated_games, write_id),
            lambda: self.players.upsert(players, write_id),
            lambda: self._store_gram(gram_matrix, write_id),
        ]
        run_concurrently(self.spark, writes)

    def factors(self) -> DataFrame:
        """Return one row per account (``kind`` user) and per game, with its ``id``, play count and ``factors``."""
        users = self.players.read().filter("factors IS NOT NULL")
        play_count = aggregate(
            "games.times", lit(0).cast("bigint"), lambda acc, times: acc + times
        )
        users = users.select(lit("user"), "steamid", play_count, "factors")
        games = self.games.read().filter(col("observations") > 0)
        games = games.select(
            lit("game"), col("game_id").cast("string"), "observations", "factors"
        )
        return users.union(games).toDF("kind", "id", "observations", "factors")


def stream_update_factors(
    replies: DataFrame,
    model: IncrementalFactorModel,
    folder: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingJob:
    """Continuously update the user and game factors of ``model`` from each account's latest recently played list."""

    def process_batch(batch: MicroBatch) -> None:
        model.update(batch.rows, batch.write_id)

    query = start_foreach_batch(
        _get_latest_recent_play(replies), process_batch, f"{folder}/progress", interval
    )
    return StreamingJob((query,), model.factors)
