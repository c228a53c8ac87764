"""Clean, encode and decode the payloads of feed messages and scoring service calls."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    struct,
    to_json,
    when,
)

from playledger.functions.columns import let
from playledger.functions.figures import is_finite
from playledger.functions.strict_json import parse_object
from playledger.schemas import struct_of


def ascii_only(text: Column) -> Column:
    """Remove non-ASCII characters from ``text``. JSON escape sequences are ASCII, so they are preserved."""
    return when(length(text) == octet_length(text), text).otherwise(
        regexp_replace(text, r"[^\x00-\x7F]", "")
    )


def flatten_payload(text: Column, squeeze: bool = True) -> Column:
    """Collapse a payload to a single line.

    With ``squeeze``, remove line feeds and shorten each run of n spaces to ceil(n / 4). Otherwise, remove line feeds
    and carriage returns and leave spaces unchanged.
    """
    single_line = replace(text, lit("\n"))
    return (
        regexp_replace(single_line, " {2,4}", " ")
        if squeeze
        else replace(single_line, lit("\r"))
    )


def encode_request(*fields: str) -> Column:
    """Serialize the named columns as a JSON object."""
    return to_json(struct(*fields))


def decode_response(reply: Column) -> Column:
    """Parse a response into ``(data, status)``; null unless it is a JSON object with a finite score, quoted or not."""

    def cast_response(parsed: Column) -> Column:
        score = parsed["data"].try_cast("double")
        return when(
            is_finite(score),
            struct(score.alias("data"), parsed["status"].alias("status")),
        )

    return let(
        parse_object(reply, struct_of("data STRING, status STRING")), cast_response
    )
