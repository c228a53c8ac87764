"""Streaming jobs over crawl responses. Responses can arrive arbitrarily late, so no watermark is applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    max_by,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from playledger.functions.times import DAY, HOUR, add_seconds, utc_floor
from playledger.operators.crawl.replies import (
    RECENCY_ORDER,
    validate_replies,
    parse_summary,
)
from playledger.operators.games.lists import nest
from playledger.operators.ranking import LIST_LENGTH, top_per_group
from playledger.operators.rejects import filter_accepted, filter_rejected
from playledger.sources.keyed_table import KeyedTable
from playledger.streaming.batches import (
    DEFAULT_INTERVAL,
    MicroBatch,
    StreamingJob,
    append_files,
    start_foreach_batch,
    upsert_aggregate,
)

WINDOW_SECONDS = DAY
SLIDE_SECONDS = 6 * HOUR

_TOP_GAMES_SCHEMA = "window_start TIMESTAMP, list ARRAY<STRUCT<rank: INT, gameid: STRING, players: BIGINT, sightings: BIGINT>>"


def stream_latest_responses(
    responses: DataFrame, folder: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingJob:
    """Maintain the latest valid response and visit count per account and endpoint; write invalid responses to rejects."""
    validated_df = validate_replies(responses)
    latest_response = max_by(
        struct("fetch_id", "fetched_at", "body"), struct(*RECENCY_ORDER)
    )
    latest_df = (
        filter_accepted(validated_df)
        .groupBy("steamid", "endpoint")
        .agg(latest_response.alias("newest"), count("*").alias("visits"))
        .select("steamid", "endpoint", "newest.*", "visits")
    )
    upsert_job = upsert_aggregate(latest_df, ["steamid", "endpoint"], folder, interval)
    rejects_job = append_files(
        filter_rejected(validated_df, *responses.columns), f"{folder}/rejects", interval
    )
    return StreamingJob(upsert_job.queries + rejects_job.queries, upsert_job.read)


def stream_now_playing(
    responses: DataFrame,
    folder: str,
    interval: str | None = DEFAULT_INTERVAL,
    k: int = LIST_LENGTH,
) -> StreamingJob:
    """Maintain the top ``k`` games by distinct players in each sliding window of profile observations.

    The state counts observations per slide interval rather than per window, and each batch re-ranks only the windows
    that overlap its event-time range.
    """
    spark = responses.sparkSession
    key_columns = ["slide", "gameid", "steamid"]
    observations_df = parse_summary(responses, ["gameid"]).select(
        utc_floor(col("fetched_at"), SLIDE_SECONDS).alias("slide"),
        "player.gameid",
        "steamid",
    )
    counts_df = (
        observations_df.filter(col("gameid") != "").groupBy(*key_columns).count()
    )
    counts_table = KeyedTable(
        spark, f"{folder}/sightings", counts_df.schema, key_columns
    )
    top_games_table = KeyedTable(
        spark, f"{folder}/charts", _TOP_GAMES_SCHEMA, ["window_start"]
    )
    overlap_seconds = WINDOW_SECONDS - SLIDE_SECONDS

    def write_batch(batch: MicroBatch) -> None:
        counts_table.upsert(batch.rows, batch.write_id)
        min_start, max_start = (
            timestamp_seconds(lit(bound))
            for bound in (batch.seen["first"] - overlap_seconds, batch.seen["last"])
        )
        window_starts = [
            add_seconds(col("slide"), -offset)
            for offset in range(0, WINDOW_SECONDS, SLIDE_SECONDS)
        ]
        totals_df = (
            counts_table.read()
            .filter(
                col("slide").between(min_start, add_seconds(max_start, overlap_seconds))
            )
            .withColumn("window_start", explode(array(*window_starts)))
            .filter(col("window_start").between(min_start, max_start))
            .groupBy("window_start", "gameid")
            .agg(
                count_distinct("steamid").alias("players"),
                F.sum("count").alias("sightings"),
            )
        )
        ranked_df = top_per_group(
            totals_df, ["window_start"], [desc("players"), "gameid"], k
        )
        top_games_df = nest(
            ranked_df.select("window_start", "rank", "gameid", "players", "sightings"),
            "window_start",
        )
        top_games_table.upsert(top_games_df, batch.write_id)

    slide_epoch = unix_seconds("slide")
    query = start_foreach_batch(
        counts_df,
        write_batch,
        f"{folder}/progress",
        interval,
        first=F.min(slide_epoch),
        last=F.max(slide_epoch),
    )
    return StreamingJob(
        (query,), lambda: top_games_table.read().select("window_start", inline("list"))
    )
