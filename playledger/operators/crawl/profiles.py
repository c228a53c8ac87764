"""Build current account profiles and their change history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
)

from playledger.operators.crawl.replies import RECENCY_ORDER, parse_summary
from playledger.operators.games.friendships import (
    build_distinct_edges,
    build_friend_edges,
)
from playledger.operators.ordering import with_preceding_aggregates
from playledger.operators.rejects import filter_accepted
from playledger.operators.skew import HotKeys
from playledger.workspace import materialize

USER_FIELDS = ("personaname", "realname", "loccountrycode", "timecreated", "profileurl")
FRIEND_FIELDS = ("profileurl", "personaname")

_TRACKED_FIELDS = ("personaname", "loccountrycode")


def build_user_records(profiles: DataFrame) -> DataFrame:
    """Build user table rows from each account's ``USER_FIELDS``. ``level`` is null because profiles do not include it."""
    return profiles.select(
        "steamid",
        col("personaname").alias("name"),
        col("realname").alias("real_name"),
        col("loccountrycode").alias("location"),
        col("timecreated").cast("string").alias("since"),
        get(regexp_extract_all("profileurl", lit("/id/([^/]*)")), 0).alias(
            "custom_url"
        ),
        lit(None).cast("string").alias("level"),
    )


def build_friend_records(friend_lists: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per account with its distinct ``friends``, enriched with ``FRIEND_FIELDS`` from ``profiles``."""
    details = profiles.select("steamid", *FRIEND_FIELDS).toDF(
        "friend_id", "url", "name"
    )
    enriched = HotKeys(build_friend_edges(friend_lists), "friend_id").join(
        build_distinct_edges(friend_lists), details, "left"
    )
    friend = struct(col("friend_id").alias("steamid"), "url", "name")
    grouped = enriched.groupBy("steamid").agg(collect_list(friend).alias("friends"))
    accounts = friend_lists.select("steamid").distinct()
    return accounts.join(grouped, "steamid", "left").withColumn(
        "friends", coalesce(sort_array("friends"), array())
    )


def build_profile_history(replies: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, merging an account's consecutive visits with the same display name and country."""
    visits = materialize(
        filter_accepted(parse_summary(replies, _TRACKED_FIELDS)).select(
            "steamid", *RECENCY_ORDER, "player"
        )
    )
    numbered_visits = with_preceding_aggregates(
        visits,
        "steamid",
        RECENCY_ORDER,
        sums={"place": lit(1)},
        maxima={"previous": struct(*RECENCY_ORDER, "player")},
    )
    version_starts = numbered_visits.filter(
        ~col("player").eqNullSafe(col("previous.player"))
    ).drop("previous", "fetch_id")
    end_markers = visits.groupBy("steamid").agg(count("*").alias("place"))

    # Each version is closed by the start of the next one, or by the account's end marker if it is the last.
    boundaries = with_preceding_aggregates(
        version_starts.unionByName(end_markers, allowMissingColumns=True),
        "steamid",
        ["place"],
        sums={"version": lit(1)},
        maxima={"opened": struct("place", "fetched_at", "player")},
    )
    return boundaries.filter(col("version") > 0).select(
        "steamid",
        col("version").cast("int"),
        "opened.player.*",
        col("opened.fetched_at").alias("valid_from"),
        col("fetched_at").alias("valid_to"),
        (col("place") - col("opened.place")).alias("visits"),
    )
