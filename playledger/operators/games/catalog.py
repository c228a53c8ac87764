"""Game catalog parsing and validation. Raw lines may be corrupt, and games may be duplicated or missing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from playledger.functions.columns import with_computed_columns
from playledger.functions.strict_json import (
    cast_to_schema,
    parse_object,
    to_untyped_schema,
)
from playledger.operators.ranking import last_per_group
from playledger.operators.rejects import filter_accepted
from playledger.operators.skew import join_dimension
from playledger.schemas import CATALOG_ENTRY_SCHEMA, struct_of

DISPLAY_FIELDS = ("name", "header_image")


def parse_catalog(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse ``fields`` (default: all) from each ``line``. Only corrupt rows get an ``error`` and keep the raw text."""
    entry_schema = struct_of(CATALOG_ENTRY_SCHEMA)
    selected_schema = StructType(
        [entry_schema[name] for name in fields or entry_schema.names]
    )
    parsed = with_computed_columns(
        lines, entry=parse_object(col("line"), to_untyped_schema(selected_schema))
    )
    is_corrupt = col("entry").isNull()
    return parsed.select(
        "line_no",
        *[
            cast_to_schema(col("entry")[field.name], field.dataType).alias(field.name)
            for field in selected_schema
        ],
        when(is_corrupt, col("line")).alias("line"),
        when(is_corrupt, "not one JSON object").alias("error"),
    )


def get_catalog_entries(
    lines: DataFrame, *fields: str, dedupe: bool = False
) -> DataFrame:
    """Return ``appid`` and ``fields`` for valid entries with an id. With ``dedupe``, keep the last entry per game."""
    entries = filter_accepted(
        parse_catalog(lines, "steam_appid", *fields)
    ).withColumnRenamed("steam_appid", "appid")
    entries = entries.filter(col("appid").isNotNull())
    return (
        last_per_group(entries, ["appid"], ["line_no"]) if dedupe else entries
    ).select("appid", *fields)


def genre_names() -> Column:
    """Return the distinct non-null names in an entry's ``genres``."""
    return array_distinct(array_compact("genres.description"))


def join_catalog(games: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join the catalog on ``appid``. Unmatched games are dropped, and duplicate entries yield a row each."""
    return join_dimension(games, catalog, "appid").withColumnRenamed(
        "appid", "steam_appid"
    )


def find_catalog_mismatches(
    audience_counts: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return owned games that do not have exactly one catalog entry, with the ``problem`` type and ``owners`` count."""
    variant_count = count_distinct(struct(*DISPLAY_FIELDS)).alias("variants")
    entry_counts = catalog.groupBy("appid").agg(
        count("*").alias("entries"), variant_count
    )
    problem = (
        when(col("variants") == 1, "repeated")
        .when(col("variants") > 1, "conflicting")
        .otherwise("missing")
    )
    return (
        audience_counts.join(entry_counts, "appid", "left")
        .select(
            "appid",
            problem.alias("problem"),
            zeroifnull("entries").alias("entries"),
            "owners",
        )
        .filter(col("entries") != 1)
    )
