"""Jobs that discover accounts, fetch their data, write the parsed responses to files and report on the crawl."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    isnull,
    lit,
    posexplode_outer,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from playledger.operators.crawl import (
    pages,
    profiles,
    quality,
    replies,
    requests,
    user_index,
)
from playledger.operators.crawl.requests import LISTING_PAGES, Site
from playledger.operators.json_fields import infer_fields
from playledger.operators.ranking import last_per_group, top_per_group
from playledger.operators.rejects import filter_accepted, filter_rejected
from playledger.sources.inputs import read_input, read_inputs
from playledger.sources.jsonl import read_jsonl, write_jsonl
from playledger.sources.remote import Transport, fetch_documents, recorded_transport
from playledger.workspace import run_concurrently, materialize, resolve_output_folder


@dataclass(frozen=True)
class CrawlSource:
    """The source of a crawl's member list pages, linked profile pages and API responses.

    All data is fetched lazily.
    """

    member_pages: Callable[[], DataFrame]
    profile_pages: Callable[[DataFrame], DataFrame]
    api: Transport
    site: Site = Site()
    max_parallel: int | None = None

    @classmethod
    def recorded(
        cls, member_pages: DataFrame, profile_pages: DataFrame, api_responses: DataFrame
    ) -> "CrawlSource":
        """Replay a previous crawl's logs. Each request gets its latest recorded response, even a failed one."""
        key_cols = ["steamid", "endpoint"]
        api = recorded_transport(
            last_per_group(api_responses, key_cols, replies.RECENCY_ORDER), key_cols
        )
        return cls(lambda: member_pages, lambda _: profile_pages, api)

    @classmethod
    def live(
        cls,
        spark: SparkSession,
        site: Site,
        web: Transport,
        api: Transport,
        listing_pages: int = LISTING_PAGES,
        max_parallel: int | None = None,
    ) -> "CrawlSource":
        """Fetch pages via ``web`` and API responses via ``api``, with at most ``max_parallel`` concurrent requests."""

        def fetch_pages(urls_df: DataFrame) -> DataFrame:
            fetched_df = fetch_documents(urls_df, web, max_parallel)
            metadata_cols = {
                "fetch_id": xxhash64("url"),
                "fetched_at": current_timestamp(),
                "shard": lit(0),
            }
            return materialize(fetched_df.withColumns(metadata_cols))

        def fetch_profile_pages(links_df: DataFrame) -> DataFrame:
            return fetch_pages(
                links_df.select(col("profile_url").alias("url")).distinct()
            )

        fetch_member_pages = partial(
            fetch_pages, requests.build_listing_requests(spark, listing_pages, site)
        )
        return cls(fetch_member_pages, fetch_profile_pages, api, site, max_parallel)


def run_crawl(source: CrawlSource, output_dir: str) -> dict[str, DataFrame]:
    """Discover users, call every endpoint for each, and write the results as JSON Lines, overwriting previous output.

    Returns a DataFrame backed by each output directory: the five datasets and the ``rejects``.
    """
    links_df = materialize(
        pages.extract_active_members(source.member_pages(), source.site.profile)
    )
    resolved_df = pages.resolve_links(links_df, source.profile_pages(links_df))
    index_df = user_index.index_users(resolved_df, pages.DISCOVERY_ORDER).drop(
        "sightings"
    )
    fetched_df = fetch_documents(
        requests.build_api_requests(index_df, source.site),
        source.api,
        source.max_parallel,
    )
    responses_df = materialize(fetched_df.withColumnRenamed("error", "failure"))

    validated_df = replies.validate_replies(responses_df).withColumn(
        "error", coalesce("failure", "error")
    )
    # A null requested_id distinguishes a placeholder record from a real profile that contains only its ID.
    requested_id = when(col("player").isNotNull(), col("steamid")).alias("requested_id")
    outputs = {
        "user_index": index_df,
        "user_summaries": replies.build_summary_records(responses_df, requested_id),
        "owned_games": filter_accepted(replies.parse_owned(responses_df)).select(
            "steamid", "game_count", "games"
        ),
        "friend_lists": filter_accepted(replies.parse_friends(responses_df)).select(
            "steamid", "friends"
        ),
        "recent_games": filter_accepted(replies.parse_recent(responses_df)).select(
            "steamid", "total_count", "games"
        ),
        "rejects": filter_rejected(
            validated_df, "steamid", "endpoint", "http_status", "body"
        ),
    }
    write_tasks = [
        partial(write_jsonl, df, f"{output_dir}/{name}", replace=True)
        for name, df in outputs.items()
    ]
    return dict(zip(outputs, run_concurrently(index_df.sparkSession, write_tasks)))


def crawl_full_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full crawl on recorded pages and responses, and summarize the five output datasets per user."""
    source = CrawlSource.recorded(
        *read_inputs(spark, data_dir, "member_pages", "profile_pages", "api_responses")
    )
    outputs = run_crawl(source, resolve_output_folder(spark, output_dir))
    users_df = outputs["user_index"]
    for details_df in (
        outputs["user_summaries"].select("requested_id", "personaname"),
        outputs["owned_games"].select("steamid", "game_count"),
        outputs["friend_lists"].select(
            "steamid", size("friends").cast("bigint").alias("friend_count")
        ),
        outputs["recent_games"].select(
            "steamid", col("total_count").alias("recent_count")
        ),
    ):
        users_df = users_df.join(
            details_df.withColumnRenamed(details_df.columns[0], "user_id"),
            "user_id",
            "left",
        )
    return users_df.select(
        "user_idx",
        "user_id",
        "personaname",
        "game_count",
        "friend_count",
        "recent_count",
    )


def extract_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the profile links of online and in-game members from every fetched member list."""
    return pages.extract_active_members(read_input(spark, data_dir, "member_pages"))


def extract_profile_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the account ID from both the script and the item showcase of every fetched profile page."""
    return pages.extract_profile_ids(read_input(spark, data_dir, "profile_pages"))


def _resolve_member_links(spark: SparkSession, data_dir: str) -> DataFrame:
    links_df = materialize(extract_active_members(spark, data_dir))
    return pages.resolve_links(links_df, read_input(spark, data_dir, "profile_pages"))


def crawl_discover_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve active members to accounts, index them in discovery order and write the user index."""
    index_df = user_index.index_users(
        _resolve_member_links(spark, data_dir), pages.DISCOVERY_ORDER
    )
    write_jsonl(
        index_df.drop("sightings"),
        f"{resolve_output_folder(spark, output_dir)}/user_index",
        replace=True,
    )
    return index_df


def crawl_merge_worker_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the accounts found by each crawl worker and index every entry, including duplicates."""
    return user_index.index_sharded_users(
        _resolve_member_links(spark, data_dir), pages.DISCOVERY_ORDER
    )


def crawl_discovery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages, links and accounts per crawl worker to identify unresolved links and duplicated work."""
    member_pages, profile_pages = read_inputs(
        spark, data_dir, "member_pages", "profile_pages"
    )
    links_df = materialize(pages.extract_active_members(member_pages))
    return quality.discovery_report(
        member_pages, links_df, pages.resolve_links(links_df, profile_pages)
    )


def crawl_plan_requests(
    spark: SparkSession, data_dir: str, listing_pages: int = LISTING_PAGES
) -> DataFrame:
    """List every URL that a full crawl fetches: the member lists, plus four API calls per indexed account."""
    return requests.plan_requests(
        read_input(spark, data_dir, "user_index"), listing_pages
    )


def crawl_resume_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending requests of an interrupted crawl, with their attempt counts."""
    return requests.find_pending_requests(
        *read_inputs(spark, data_dir, "user_index", "api_responses")
    )


def crawl_fetch_documents(
    spark: SparkSession,
    data_dir: str,
    transport: Transport | None = None,
    max_parallel: int | None = None,
) -> DataFrame:
    """Resend each logged API request through ``transport``, which by default replays the first recorded response."""
    log_df = read_input(spark, data_dir, "api_responses")
    key_cols = ["steamid", "endpoint"]
    earliest_df = top_per_group(log_df, key_cols, replies.RECENCY_ORDER, 1).filter(
        col("http_status").isNotNull()
    )
    transport = transport or recorded_transport(earliest_df, key_cols)
    fetched_df = fetch_documents(
        requests.with_api_url(log_df.select(*key_cols).distinct(), Site()),
        transport,
        max_parallel,
    )
    return fetched_df.select(
        *key_cols,
        "http_status",
        "body",
        col("error").isNotNull().alias("failed"),
        "error",
    )


def crawl_user_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one profile per summary response, with a placeholder record for each failed request."""
    summaries_df = replies.build_summary_records(
        read_input(spark, data_dir, "api_responses"), "fetch_id"
    )
    return write_jsonl(
        summaries_df,
        f"{resolve_output_folder(spark, output_dir)}/user_summaries",
        replace=True,
    )


def _write_lists(
    parsed_df: DataFrame, output_dir: str | None, name: str, *fields: str
) -> DataFrame:
    """Write the ``fields`` of valid responses, plus the rejects. The last field is an array, returned exploded."""
    spark = parsed_df.sparkSession
    validated_df = materialize(parsed_df)
    path = f"{resolve_output_folder(spark, output_dir)}/{name}"
    outputs = {
        path: filter_accepted(validated_df).select("fetch_id", "steamid", *fields),
        f"{path}_rejects": filter_rejected(
            validated_df, "fetch_id", "steamid", "http_status", "body"
        ),
    }
    write_tasks = [
        partial(write_jsonl, df, output_path, replace=True)
        for output_path, df in outputs.items()
    ]
    exploded_df = replies.explode_records(
        run_concurrently(spark, write_tasks)[0], fields[-1]
    )
    return exploded_df.select("fetch_id", "pos", "steamid", *fields[:-1], "element.*")


def crawl_owned_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the parsed game libraries, quarantine invalid responses, and return the games written."""
    parsed_df = replies.parse_owned(read_input(spark, data_dir, "api_responses"))
    return _write_lists(parsed_df, output_dir, "owned_games", "game_count", "games")


def crawl_friend_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the parsed friend lists, quarantine invalid responses, and return the friends written."""
    parsed_df = replies.parse_friends(read_input(spark, data_dir, "api_responses"))
    friends_df = _write_lists(parsed_df, output_dir, "friend_lists", "friends")
    return friends_df.toDF(
        "fetch_id", "pos", "steamid", "friend_id", "friend_since", "relationship"
    )


def crawl_recent_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the recently played games, quarantine invalid responses, and return the games written."""
    parsed_df = replies.parse_recent(read_input(spark, data_dir, "api_responses"))
    games_df = _write_lists(
        parsed_df, output_dir, "recent_games", "total_count", "games"
    )
    return games_df.drop("img_icon_url", "img_logo_url")


def crawl_files_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replace: bool = True,
    infer_schema: bool = False,
) -> DataFrame:
    """Export the three nested user tables as JSON Lines, read them back and compute totals per account."""
    export_dir = resolve_output_folder(spark, output_dir)

    def export_and_summarize(name: str, array_col: str) -> DataFrame:
        written_df = write_jsonl(
            read_input(spark, data_dir, name), f"{export_dir}/{name}", replace
        )
        df = read_jsonl(spark, f"{export_dir}/{name}") if infer_schema else written_df
        exploded_df = df.select(
            "steamid", isnull(array_col).alias("no_list"), posexplode_outer(array_col)
        )
        return exploded_df.groupBy(lit(name).alias("source"), "steamid").agg(
            count_if(zeroifnull("pos") == 0).alias("row_count"),
            count_if("no_list").alias("null_lists"),
            count_if(isnull("pos") & ~col("no_list")).alias("empty_lists"),
            count("pos").alias("elements"),
            F.sum("col").alias("total"),
        )

    owned_df, friends_df, recent_df = run_concurrently(
        spark,
        [
            partial(export_and_summarize, "owned_games", "games.playtime_forever"),
            partial(export_and_summarize, "friend_lists", "friends.friend_since"),
            partial(export_and_summarize, "recent_games", "games.playtime_forever"),
        ],
    )
    return owned_df.union(friends_df).union(recent_df)


def json_infer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count JSON paths and value types in raw responses and catalog lines to find optional and mixed-type fields."""
    responses_df, catalog_df = read_inputs(
        spark, data_dir, "api_responses", "game_details"
    )
    documents_df = responses_df.select("endpoint", "body").union(
        catalog_df.select(lit("catalog"), "line")
    )
    return infer_fields(documents_df.toDF("source", "text"))


def crawl_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, failures by type and late-arriving log records per day and endpoint."""
    return quality.health_report(read_input(spark, data_dir, "api_responses"))


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an effective-dated history of each account's display name and country from its profile snapshots."""
    return profiles.build_profile_history(read_input(spark, data_dir, "api_responses"))
