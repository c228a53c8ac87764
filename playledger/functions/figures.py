"""Numeric parsing and feature derivation for the string fields of a loan application.

The parsers return null for invalid input instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, trim, when

_DIGITS = r"\A[0-9]+\z"
_INTEGER = r"\A[-+]?[0-9]+\z"
_DECIMAL = r"\A[-+]?[0-9]+(?:\.[0-9]+)?\z"


def to_integer(text: Column, datatype: str = "int") -> Column:
    """Parse optionally signed ASCII digits as an integer. Return null if the value overflows ``datatype``."""
    return when(text.rlike(_INTEGER), text.try_cast(datatype))


def to_decimal(text: Column) -> Column:
    """Parse a number with an optional sign and fractional part as a double."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def digits_or_zero(text: Column, datatype: str = "bigint") -> Column:
    """Parse a digits-only string. Other strings, including decimals and negatives, become 0. Nulls are preserved."""
    return when(~text.rlike(_DIGITS), 0).otherwise(text.try_cast(datatype))


def zero_if_empty(text: Column) -> Column:
    """Replace empty strings with ``'0'``. Nulls are preserved."""
    return when(text == "", "0").otherwise(text)


def zero_if_contains(text: Column, substring: str) -> Column:
    """Replace strings containing ``substring`` with ``'0'``, e.g. values shifted in from an adjacent field."""
    return when(text.contains(substring), "0").otherwise(text)


def strip_unit(text: Column, unit: str) -> Column:
    """Remove all occurrences of ``unit`` from ``text`` and trim surrounding spaces."""
    return trim(replace(text, lit(unit)))


def parse_percent(text: Column) -> Column:
    """Parse a percentage, e.g. ``' 12.50%'`` to 12.5. The percent sign is optional."""
    return to_decimal(strip_unit(text, "%"))


def parse_term(text: Column) -> Column:
    """Parse a loan term, e.g. ``' 36 months'`` to 36. The unit is optional."""
    return to_integer(strip_unit(text, " months"))


def percent_to_fraction(percent: Column) -> Column:
    """Convert a percentage to a fraction, e.g. 12.5 to 0.125."""
    return percent / 100


def term_indicators(term: Column) -> tuple[Column, Column]:
    """One-hot encode the loan term as ``(short, long)``. Any term other than 36 months counts as long."""
    return (term == 36).cast("double"), (term != 36).cast("double")


def funded_amount(fund_rate: Column, loan_amount: Column) -> Column:
    """Compute the dollar amount funded so far from the percentage funded."""
    return percent_to_fraction(fund_rate) * loan_amount


def round_score(output: Column) -> Column:
    """Round a model output half up to three decimal places for publishing."""
    return F.round(output, 3)


def is_finite(number: Column) -> Column:
    """Return whether the value is neither NaN nor infinite. Nulls are preserved."""
    return F.abs(number) < float("inf")


def grade_or_unknown(grade: Column) -> Column:
    """Keep credit grades ``A`` to ``G`` and map all other values to ``unknown``."""
    return when(grade.isin(*"ABCDEFG"), grade).otherwise("unknown")
