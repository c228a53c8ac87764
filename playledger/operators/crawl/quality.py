"""Crawl health and data quality reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from playledger.functions.strict_json import is_object
from playledger.functions.times import HOUR, add_seconds, utc_date
from playledger.operators.ordering import with_preceding_aggregates
from playledger.workspace import materialize

_OUTCOMES = ("no_answer", "http_errors", "bad_bodies", "good")


def discovery_report(
    member_pages: DataFrame, links: DataFrame, resolved_links: DataFrame
) -> DataFrame:
    """Count each shard's pages, links, resolved links, distinct accounts and the accounts it discovered first."""
    shard_accounts = materialize(resolved_links.groupBy("shard", "user_id").count())
    first_shards = shard_accounts.groupBy("user_id").agg(F.min("shard").alias("shard"))
    metrics = [
        member_pages.groupBy("shard").agg(count("*").alias("pages")),
        links.groupBy("shard").agg(count("*").alias("links")),
        shard_accounts.groupBy("shard").agg(
            F.sum("count").alias("resolved"), count("*").alias("accounts")
        ),
        first_shards.groupBy("shard").agg(count("*").alias("found_first")),
    ]
    return reduce(
        lambda report, metric: report.join(metric, "shard", "left"), metrics
    ).fillna(0)


def health_report(replies: DataFrame, late_after: int = HOUR) -> DataFrame:
    """Count calls, accounts and outcomes per UTC day and endpoint.

    A call is ``late`` if it was logged after a call for the same account made more than ``late_after`` seconds later.
    """
    status = col("http_status")
    outcome = (
        when(status.isNull(), 0)
        .when(status != 200, 1)
        .when(~is_object(col("body")), 2)
        .otherwise(3)
    )
    calls = materialize(
        replies.select(
            "steamid", "fetch_id", "endpoint", "fetched_at", outcome.alias("outcome")
        )
    )
    return (
        with_preceding_aggregates(
            calls, "steamid", ["fetch_id"], maxima={"logged_up_to": col("fetched_at")}
        )
        .groupBy(utc_date(col("fetched_at")).alias("day"), "endpoint")
        .agg(
            count("*").alias("calls"),
            count_distinct("steamid").alias("accounts"),
            *[
                count_if(col("outcome") == code).alias(name)
                for code, name in enumerate(_OUTCOMES)
            ],
            count_if(
                add_seconds(col("fetched_at"), late_after) < col("logged_up_to")
            ).alias("late"),
        )
    )


def _audit_table(
    source: str,
    table: DataFrame,
    ids: Column,
    reported_count: Column,
    indexed_accounts: DataFrame,
) -> DataFrame:
    length = array_size(ids)
    non_null_ids = array_compact(ids)
    checks = {
        "null_lists": ids.isNull(),
        "empty_lists": length == 0,
        "wrong_counts": length != reported_count,
        "null_ids": length - array_size(non_null_ids),
        "repeated_ids": array_size(non_null_ids)
        - array_size(array_distinct(non_null_ids)),
    }
    totals = [zeroifnull(F.sum(name)).alias(name) for name in checks]

    # Group by a row hash to avoid shuffling the array columns.
    versions = table.groupBy(
        "steamid", unhex(sha2(to_json(struct(*table.columns)), 256))
    ).agg(
        count("*").alias("rows"),
        *[F.sum(check.cast("bigint")).alias(name) for name, check in checks.items()],
    )
    accounts = versions.groupBy("steamid").agg(
        F.sum("rows").alias("rows"), count("*").alias("versions"), *totals
    )
    return accounts.join(
        indexed_accounts, col("steamid") == col("user_id"), "left"
    ).agg(
        lit(source).alias("source"),
        zeroifnull(F.sum("rows")).alias("row_count"),
        count("*").alias("accounts"),
        zeroifnull(F.sum(col("rows") - col("versions"))).alias("repeated_rows"),
        count_if(col("versions") > 1).alias("conflicting_accounts"),
        count_if(col("user_id").isNull()).alias("unindexed_accounts"),
        *totals,
    )


def audit_inputs(
    owned: DataFrame, friend_lists: DataFrame, recent: DataFrame, index: DataFrame
) -> DataFrame:
    """Return one row per input table with counts of duplicates, missing values and unindexed accounts."""
    indexed_accounts = index.select("user_id").distinct()
    audits = [
        _audit_table(
            "owned_games",
            owned,
            col("games.appid"),
            col("game_count"),
            indexed_accounts,
        ),
        _audit_table(
            "friend_lists",
            friend_lists,
            col("friends.steamid"),
            lit(None),
            indexed_accounts,
        ),
        _audit_table(
            "recent_games",
            recent,
            col("games.appid"),
            col("total_count"),
            indexed_accounts,
        ),
    ]
    return reduce(DataFrame.union, audits)
