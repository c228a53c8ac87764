"""Spark DDL schemas for the input tables and the documents they contain."""

from functools import cache

from pyspark.sql.types import StructType

OWNED_LIST_TYPE = "ARRAY<STRUCT<appid: BIGINT, playtime_forever: BIGINT>>"
FRIEND_LIST_TYPE = (
    "ARRAY<STRUCT<steamid: STRING, friend_since: BIGINT, relationship: STRING>>"
)
RECENT_LIST_TYPE = """ARRAY<STRUCT<appid: BIGINT, name: STRING, playtime_2weeks: BIGINT, playtime_forever: BIGINT,
    img_icon_url: STRING, img_logo_url: STRING>>"""

PROFILE_SCHEMA = """steamid STRING, personaname STRING, realname STRING, profileurl STRING, primaryclanid STRING,
    gameid STRING, gameextrainfo STRING, personastate BIGINT, personastateflags BIGINT,
    communityvisibilitystate BIGINT, profilestate BIGINT, loccountrycode STRING, locstatecode STRING,
    loccityid BIGINT, timecreated BIGINT, lastlogoff BIGINT, avatar STRING, avatarmedium STRING, avatarfull STRING"""

CATALOG_ENTRY_SCHEMA = """steam_appid BIGINT, name STRING, type STRING, is_free BOOLEAN, required_age TINYINT,
    detailed_description STRING, short_description STRING, supported_language STRING, header_image STRING,
    website STRING, developers ARRAY<STRING>, publishers ARRAY<STRING>,
    platforms STRUCT<windows: BOOLEAN, mac: BOOLEAN, linux: BOOLEAN>,
    price STRUCT<currency: STRING, initial: INT, final: INT, discount_percent: INT>,
    metacritic STRUCT<score: INT, url: STRING>, release_date STRUCT<coming_soon: BOOLEAN, release_date: STRING>,
    categories ARRAY<STRUCT<id: INT, description: STRING>>, genres ARRAY<STRUCT<id: STRING, description: STRING>>,
    screenshots ARRAY<STRUCT<id: INT, path_thumbnail: STRING, path_full: STRING>>, achievements INT,
    about STRING, background STRING, recommendations INT, support_info STRUCT<url: STRING, email: STRING>,
    pc_requirements STRUCT<minimum: STRING>, mac_requirements STRUCT<minimum: STRING>,
    linux_requirements STRUCT<minimum: STRING>"""

# Loan application fields. The feed sends all of them as strings.
APPLICATION_FIELDS = tuple(
    """member_id loan_amnt funded_amnt fund_rate term int_rate annual_inc dti bc_util bc_open_to_buy
    total_il_high_credit_limit installment grade sub_grade emp_title emp_length home_ownership purpose addr_state
    zip_code initial_list_status application_type earliest_cr_line last_credit_pull_d revol_bal revol_util open_acc
    delinq_2yrs description""".split()
)


def string_schema(fields: tuple[str, ...]) -> str:
    """Build a DDL schema that declares each of ``fields`` as ``STRING``."""
    return ", ".join(f"{field} STRING" for field in fields)


INPUT_SCHEMAS = {
    "member_pages": "fetch_id BIGINT, shard INT, page_no BIGINT, url STRING, fetched_at TIMESTAMP, body STRING",
    "profile_pages": "fetch_id BIGINT, url STRING, fetched_at TIMESTAMP, body STRING",
    "api_responses": """fetch_id BIGINT, steamid STRING, endpoint STRING, fetched_at TIMESTAMP, http_status INT,
        body STRING""",
    "user_index": "user_idx BIGINT, user_id STRING",
    "owned_games": f"steamid STRING, game_count BIGINT, games {OWNED_LIST_TYPE}",
    "friend_lists": f"steamid STRING, friends {FRIEND_LIST_TYPE}",
    "recent_games": f"steamid STRING, total_count BIGINT, games {RECENT_LIST_TYPE}",
    "game_details": "line_no BIGINT, line STRING",
    "loan_applications": f"application_id BIGINT, applied_at TIMESTAMP, {string_schema(APPLICATION_FIELDS)}, roi DOUBLE",
    "loan_messages": "message_id BIGINT, msg_key STRING, msg_value STRING, sent_at TIMESTAMP, received_at TIMESTAMP",
    "feature_template": "slot BIGINT, feature STRING, default_value DOUBLE",
    "model_nodes": """node_id BIGINT, root_id BIGINT, is_leaf BOOLEAN, feature STRING, threshold DOUBLE,
        yes_id BIGINT, no_id BIGINT, missing_id BIGINT, leaf_value DOUBLE""",
}


@cache
def struct_of(ddl: str) -> StructType:
    """Parse ``ddl`` into a ``StructType``. Requires an active Spark session."""
    return StructType.fromDDL(ddl)
