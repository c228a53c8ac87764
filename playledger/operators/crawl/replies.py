"""Parse API replies into records.

Each ``parse_`` function filters the reply log to its endpoint and adds the parsed fields. A reply that is missing
required fields gets an ``error``, and ``body`` is retained only for those replies.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    max_by,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from playledger.functions.columns import let, with_computed_columns
from playledger.functions.strict_json import parse_object
from playledger.operators.ranking import last_per_group
from playledger.operators.rejects import filter_accepted
from playledger.schemas import (
    FRIEND_LIST_TYPE,
    OWNED_LIST_TYPE,
    PROFILE_SCHEMA,
    RECENT_LIST_TYPE,
    struct_of,
)

RECENCY_ORDER = ("fetched_at", "fetch_id")

# Reply schema and required fields for each endpoint.
_SCHEMAS = {
    "summary": "response STRUCT<players: ARRAY<STRUCT<steamid: STRING>>>",
    "owned": f"response STRUCT<game_count: BIGINT, games: {OWNED_LIST_TYPE}>",
    "friends": f"friendslist STRUCT<friends: {FRIEND_LIST_TYPE}>",
    "recent": f"response STRUCT<total_count: BIGINT, games: {RECENT_LIST_TYPE}>",
}
_REQUIRED_FIELDS: Mapping[str, Callable[[Column], Mapping[str, Column]]] = {
    "summary": lambda reply: {"player": get(reply["response"]["players"], 0)},
    "owned": lambda reply: {
        "game_count": reply["response"]["game_count"],
        "games": reply["response"]["games"],
    },
    "friends": lambda reply: {"friends": reply["friendslist"]["friends"]},
    "recent": lambda reply: {"total_count": reply["response"]["total_count"]},
}


def _classify_error(reply: Column, endpoint: str) -> Column:
    error = when(col("body").isNull(), "no body").when(
        reply.isNull(), "not one JSON object"
    )
    for name, field in _REQUIRED_FIELDS[endpoint](reply).items():
        error = error.when(field.isNull(), f"no {name}")
    return error


def _parse_replies(
    replies: DataFrame,
    endpoint: str,
    schema: str | None = None,
    optional: Mapping[str, Column] | None = None,
) -> DataFrame:
    endpoint_replies = replies.filter(col("endpoint") == endpoint)
    parsed = with_computed_columns(
        endpoint_replies,
        reply=parse_object(col("body"), struct_of(schema or _SCHEMAS[endpoint])),
    )
    error = _classify_error(col("reply"), endpoint)
    error_columns = {"body": when(error.isNotNull(), col("body")), "error": error}
    return parsed.withColumns(
        {
            **_REQUIRED_FIELDS[endpoint](col("reply")),
            **(optional or {}),
            **error_columns,
        }
    ).drop("reply")


def parse_summary(replies: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Parse the first profile in each summary reply into ``player``, with the given ``fields`` (all by default)."""
    profile_schema = struct_of(PROFILE_SCHEMA)
    player_ddl = ", ".join(
        profile_schema[name].simpleString() for name in fields or profile_schema.names
    )
    return _parse_replies(
        replies, "summary", f"response STRUCT<players: ARRAY<STRUCT<{player_ddl}>>>"
    )


def parse_owned(replies: DataFrame) -> DataFrame:
    """Parse owned-games replies into ``game_count`` and ``games``."""
    return _parse_replies(replies, "owned")


def parse_friends(replies: DataFrame) -> DataFrame:
    """Parse friend-list replies into ``friends``."""
    return _parse_replies(replies, "friends")


def parse_recent(replies: DataFrame) -> DataFrame:
    """Parse recent-games replies into ``total_count`` and ``games``.

    The API omits the list for inactive accounts, so ``games`` defaults to an empty array.
    """
    games = coalesce("reply.response.games", array().cast(RECENT_LIST_TYPE))
    return _parse_replies(replies, "recent", optional={"games": games})


def build_summary_records(
    replies: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return one flattened profile per summary reply. A failed request yields a stub with only the requested id."""
    steamid = when(col("player").isNull(), col("steamid")).otherwise(
        col("player.steamid")
    )
    profile_columns = [
        f"player.{name}"
        for name in struct_of(PROFILE_SCHEMA).names
        if name != "steamid"
    ]
    return parse_summary(replies).select(
        *extra_columns, steamid.alias("steamid"), *profile_columns
    )


def validate_replies(replies: DataFrame) -> DataFrame:
    """Add an ``error`` column that flags invalid replies from any endpoint, leaving the other columns unchanged."""

    def get_error(endpoint: str) -> Column:
        return let(
            parse_object(col("body"), struct_of(_SCHEMAS[endpoint])),
            lambda reply: _classify_error(reply, endpoint),
        )

    error = when(~col("endpoint").isin(*_SCHEMAS), "unknown endpoint")
    for endpoint in _SCHEMAS:
        error = error.when(col("endpoint") == endpoint, get_error(endpoint))
    return with_computed_columns(replies, error=error)


def get_latest_valid_replies(parsed_replies: DataFrame, *columns: str) -> DataFrame:
    """Return ``fetched_at``, ``fetch_id`` and the given columns from each account's latest valid reply.

    For streaming input, the result is an aggregation and should be written in update mode.
    """
    valid = filter_accepted(parsed_replies).select("steamid", *RECENCY_ORDER, *columns)
    if not valid.isStreaming:
        return last_per_group(valid, ["steamid"], RECENCY_ORDER)
    latest = max_by(struct(*valid.columns[1:]), struct(*RECENCY_ORDER))
    return (
        valid.groupBy("steamid")
        .agg(latest.alias("newest"))
        .select("steamid", "newest.*")
    )


def get_latest_profiles(replies: DataFrame, *fields: str) -> DataFrame:
    """Return the given profile fields from each account's latest valid summary."""
    return get_latest_valid_replies(parse_summary(replies, fields), "player").select(
        "steamid", "player.*"
    )


def get_latest_libraries(replies: DataFrame) -> DataFrame:
    """Return the ``games`` from each account's latest valid owned-games reply."""
    return get_latest_valid_replies(parse_owned(replies), "games")


def explode_records(records: DataFrame, list_column: str) -> DataFrame:
    """Explode a list into one row per ``element`` with a 1-based ``pos``. An empty list yields one row with ``pos`` 0."""
    exploded = records.select(
        "*", posexplode_outer(list_column).alias("pos", "element")
    ).drop(list_column)
    return exploded.withColumn("pos", zeroifnull(col("pos") + 1))
