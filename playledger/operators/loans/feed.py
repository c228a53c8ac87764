"""Build records for the application feed's topic, and parse the messages consumed from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, schema_of_variant, when

from playledger.functions.columns import with_computed_columns
from playledger.functions.payloads import ascii_only, flatten_payload
from playledger.functions.strict_json import parse_object, quote_numbers
from playledger.operators.ordering import assign_row_numbers
from playledger.schemas import struct_of, string_schema

# The fields that the scorer reads from an application.
SCORER_FIELDS = tuple(
    """member_id bc_open_to_buy total_il_high_credit_limit dti annual_inc bc_util int_rate term loan_amnt fund_rate
    funded_amnt""".split()
)


def _distinct_payloads(messages: DataFrame, squeeze: bool) -> DataFrame:
    value = flatten_payload(col("msg_value"), squeeze).alias("record_value")
    return (
        messages.filter(col("msg_value").isNotNull())
        .select("message_id", value)
        .distinct()
    )


def to_unkeyed_records(messages: DataFrame) -> DataFrame:
    """Convert each distinct payload to a single-line record with a null key and collapsed indentation."""
    null_key = lit(None).cast("string").alias("record_key")
    return _distinct_payloads(messages, squeeze=True).select(
        "message_id", null_key, "record_value"
    )


def to_keyed_records(messages: DataFrame) -> DataFrame:
    """Convert each distinct payload to a single-line record keyed by its 1-based row number plus a trailing space."""
    numbered, _ = assign_row_numbers(
        _distinct_payloads(messages, squeeze=False), ["message_id"], "number", start=1
    )
    key = concat(col("number").cast("string"), lit(" ")).alias("record_key")
    return numbered.select("message_id", key, "record_value")


def parse_applications(
    messages: DataFrame,
    fields: Sequence[str] = SCORER_FIELDS,
    drop_non_ascii: bool = False,
) -> DataFrame:
    """Add the text of the named ``fields`` to each message, or an ``error`` if it is not one JSON object."""
    payload = ascii_only(col("msg_value")) if drop_non_ascii else col("msg_value")
    application = parse_object(
        quote_numbers(payload, fields), struct_of(string_schema(tuple(fields)))
    )
    error = when(col("application").isNull(), "not one JSON object").alias("error")
    return with_computed_columns(messages, application=application).select(
        *messages.columns, "application.*", error
    )


def parse_with_dedupe_key(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse well-formed messages and derive ``dedupe_key`` from ``id`` if a non-empty string, else ``message_id``."""
    schema = struct_of(f"id VARIANT, {string_schema(tuple(fields))}")
    parsed = with_computed_columns(
        messages,
        application=parse_object(quote_numbers(col("msg_value"), fields), schema),
    )
    feed_id = col("application.id")
    has_valid_id = (schema_of_variant(feed_id) == "STRING") & (
        feed_id.cast("string") != ""
    )
    key = when(has_valid_id, concat(lit("id:"), feed_id.cast("string")))
    key = key.otherwise(concat(lit("message:"), col("message_id").cast("string")))
    well_formed = parsed.filter(col("application").isNotNull())
    return well_formed.select(
        key.alias("dedupe_key"),
        "message_id",
        *[f"application.{field}" for field in fields],
    )
