"""UTC date and time bucketing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

HOUR = 3600
DAY = 24 * HOUR


def utc_floor(instant: Column, seconds: int) -> Column:
    """Truncate ``instant`` to the start of its ``seconds``-long bucket. Buckets are aligned to midnight UTC."""
    epoch_seconds = unix_seconds(instant)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of ``instant``."""
    return date_from_unix_date(floor(unix_seconds(instant) / DAY).cast("int"))


def utc_month(instant: Column) -> Column:
    """Return the UTC month of ``instant``, e.g. ``2023-04``."""
    return date_format(utc_date(instant), "yyyy-MM")


def utc_midnight(iso_date: str) -> Column:
    """Return the timestamp of midnight UTC on a date such as ``2023-10-01``."""
    return lit(f"{iso_date}T00:00:00Z").cast("timestamp")


def add_seconds(instant: Column, seconds: int | Column) -> Column:
    """Add elapsed seconds to ``instant``, unaffected by daylight saving time transitions."""
    return timestamp_micros(
        unix_micros(instant) + lit(seconds).cast("bigint") * 1_000_000
    )
