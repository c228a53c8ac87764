"""Extract accounts from member lists and profile pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, posexplode

from playledger.functions import markup
from playledger.functions.columns import with_computed_columns
from playledger.operators.crawl.requests import Site
from playledger.operators.ranking import last_per_group
from playledger.operators.skew import salted_join

# Sort by crawler shard, then by discovery order within each shard.
DISCOVERY_ORDER = ("shard", "page_no", "fetch_id", "pos")


def extract_active_members(
    member_pages: DataFrame, profile_prefix: str = Site.profile
) -> DataFrame:
    """Return one row per link to an online or in-game member, with its 1-based ``pos`` on the fetched page."""
    links = posexplode(markup.active_member_links(col("body"), profile_prefix)).alias(
        "index", "profile_url"
    )
    exploded = member_pages.select("fetch_id", "shard", "page_no", links)
    return exploded.select(
        "fetch_id", (col("index") + 1).alias("pos"), "shard", "page_no", "profile_url"
    )


def extract_profile_ids(profile_pages: DataFrame) -> DataFrame:
    """Extract the account ids from each fetched page's script and showcase, dropping pages that have neither."""
    body = col("body")
    parsed = with_computed_columns(
        profile_pages,
        script_id=markup.script_id(body),
        showcase_id=markup.showcase_id(body),
    )
    with_ids = parsed.filter(coalesce("script_id", "showcase_id").isNotNull())
    return with_ids.select("fetch_id", "url", "script_id", "showcase_id")


def resolve_links(members: DataFrame, profile_pages: DataFrame) -> DataFrame:
    """Resolve each member link to the latest non-null ``user_id`` fetched for its profile, dropping unmatched links."""
    profiles = with_computed_columns(
        profile_pages, user_id=markup.script_id(col("body"))
    ).filter(col("user_id").isNotNull())
    latest = last_per_group(profiles.drop("body"), ["url"], ["fetched_at", "fetch_id"])
    latest = latest.select(col("url").alias("profile_url"), "user_id")
    return salted_join(members, latest, "profile_url").select(
        *DISCOVERY_ORDER, "user_id"
    )
