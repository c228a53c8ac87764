"""Plan crawl requests and find those that are still pending."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    create_map,
    explode,
    lit,
    struct,
    zeroifnull,
)

from playledger.functions.strict_json import is_object

LISTING_PAGES = 400

# Maps each API endpoint to its account id query parameter.
ENDPOINTS = {
    "summary": "steamids",
    "owned": "steamid",
    "friends": "steamid",
    "recent": "steamid",
}


@dataclass(frozen=True)
class Site:
    """URL prefixes for a community's member lists, named profiles and API."""

    listing: str = "https://community.example/members?p="
    profile: str = "https://community.example/id/"
    api: str = "https://api.example/"


def _explode_endpoints(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        "steamid", explode(array(*map(lit, ENDPOINTS))).alias("endpoint")
    )


def build_listing_requests(spark: SparkSession, n_pages: int, site: Site) -> DataFrame:
    """Return the ``page_no`` and ``url`` of the first ``n_pages`` member list pages."""
    page_numbers = spark.range(1, n_pages + 1).toDF("page_no")
    return page_numbers.withColumn(
        "url", concat(lit(site.listing), col("page_no").cast("string"))
    )


def with_api_url(requests: DataFrame, site: Site) -> DataFrame:
    """Add the request ``url`` for each row's ``endpoint`` and ``steamid``."""
    id_param = create_map(*[lit(text) for pair in ENDPOINTS.items() for text in pair])[
        col("endpoint")
    ]
    return requests.withColumn(
        "url",
        concat(lit(site.api), "endpoint", lit("?"), id_param, lit("="), "steamid"),
    )


def build_api_requests(index: DataFrame, site: Site) -> DataFrame:
    """Return one ``(steamid, endpoint, url)`` row per distinct indexed account and endpoint."""
    return with_api_url(
        _explode_endpoints(index.select(col("user_id").alias("steamid")).distinct()),
        site,
    )


def plan_requests(
    index: DataFrame, n_pages: int = LISTING_PAGES, site: Site = Site()
) -> DataFrame:
    """Return all listing and API requests for a crawl as ``(endpoint, request_key, url)`` rows."""
    listings = build_listing_requests(index.sparkSession, n_pages, site)
    return listings.select(
        lit("members").alias("endpoint"),
        col("page_no").cast("string").alias("request_key"),
        "url",
    ).union(build_api_requests(index, site).select("endpoint", "steamid", "url"))


def find_pending_requests(index: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the requests for indexed or previously fetched accounts that have no JSON object reply yet."""
    attempts = replies.groupBy("steamid", "endpoint").agg(
        count("*").alias("attempts"),
        F.max(is_object(col("body"))).alias("done"),
        F.max(struct("fetched_at", "fetch_id", "http_status")).alias("last"),
    )
    accounts = replies.select("steamid").union(index.select("user_id")).distinct()
    return (
        _explode_endpoints(accounts)
        .join(attempts, ["steamid", "endpoint"], "left")
        .filter(~col("done").eqNullSafe(True))
        .select(
            "steamid",
            "endpoint",
            zeroifnull("attempts").alias("attempts"),
            col("last.fetched_at").alias("last_attempt_at"),
            col("last.http_status").alias("last_status"),
        )
    )
