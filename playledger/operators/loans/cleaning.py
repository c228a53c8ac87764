"""Two rule sets for parsing an application's string fields into numbers.

A rule parses one field and returns null if the application should be rejected. Rule sets are plain mappings, so
callers can override individual rules: ``{**TEXT_RULES, "dti": optional_decimal}`` uses the applicant's own ratio.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, trim, when

from playledger.functions import figures
from playledger.functions.columns import with_computed_columns

Rule = Callable[[Column], Column]
RuleSet = Mapping[str, Rule]


def constant_rule(value: float, datatype: str) -> Rule:
    """Create a rule that ignores its input and always returns ``value``."""
    return lambda _: lit(value).cast(datatype)


def trimmed_integer(text: Column, datatype: str = "int") -> Column:
    """Parse an integer, ignoring leading and trailing spaces."""
    return figures.to_integer(trim(text), datatype)


def optional_decimal(text: Column) -> Column:
    """Parse a decimal, ignoring leading and trailing spaces. Null and blank values default to 0."""
    return figures.to_decimal(figures.zero_if_empty(trim(coalesce(text, lit("")))))


# Credit values that are not plain digits default to 0.
INTEGER_RULES: RuleSet = {
    "member_id": trimmed_integer,
    "bc_open_to_buy": figures.digits_or_zero,
    "total_il_high_credit_limit": figures.digits_or_zero,
    "dti": constant_rule(0, "bigint"),
    "annual_inc": partial(figures.digits_or_zero, datatype="int"),
    "bc_util": figures.digits_or_zero,
    "int_rate": figures.parse_percent,
    "term": figures.parse_term,
    "loan_amnt": partial(trimmed_integer, datatype="bigint"),
    "fund_rate": constant_rule(0, "bigint"),
    "funded_amnt": trimmed_integer,
}

# Decimals are preserved, blanks default to 0, and any other value rejects the application.
TEXT_RULES: RuleSet = {
    "member_id": figures.to_integer,
    "bc_open_to_buy": optional_decimal,
    "total_il_high_credit_limit": optional_decimal,
    "dti": constant_rule(0, "double"),
    "annual_inc": lambda text: figures.to_integer(
        figures.zero_if_contains(text, "RENT")
    ).cast("double"),
    "bc_util": optional_decimal,
    "int_rate": lambda text: figures.to_decimal(
        figures.zero_if_empty(figures.strip_unit(text, "%"))
    ),
    "term": lambda text: figures.to_integer(
        figures.zero_if_empty(figures.strip_unit(text, " months"))
    ),
    "loan_amnt": optional_decimal,
    "fund_rate": optional_decimal,
    "funded_amnt": lambda text: figures.to_integer(text).cast("double"),
}

RULE_SETS = {"integer": INTEGER_RULES, "text": TEXT_RULES}


def apply_rules(raw: DataFrame, rules: RuleSet, prefix: str) -> DataFrame:
    """Add a ``prefix + field`` column with each field's cleaned value, or null if the value is invalid."""
    return with_computed_columns(
        raw, **{prefix + field: rule(col(field)) for field, rule in rules.items()}
    )


def has_invalid_field(rules: RuleSet, prefix: str) -> Column:
    """Return a predicate that is true where :func:`apply_rules` found an invalid field."""
    return expr(" OR ".join(f"{prefix}{field} IS NULL" for field in rules))


def clean(raw: DataFrame, rules: RuleSet) -> DataFrame:
    """Replace fields with their cleaned values, and list invalid fields with their raw values in ``error``.

    Other columns are preserved, and an upstream ``error`` takes precedence.
    """
    field_errors = [
        f"if(_{field} IS NULL, '{field} ' || coalesce(quote({field}), 'missing'), NULL)"
        for field in rules
    ]
    error = when(
        has_invalid_field(rules, "_"),
        expr(f"'unreadable: ' || concat_ws(', ', {', '.join(field_errors)})"),
    )
    if "error" in raw.columns:
        error = coalesce("error", error)
    passthrough_cols = [
        name for name in raw.columns if name not in rules and name != "error"
    ]
    cleaned_cols = [col(f"_{field}").alias(field) for field in rules]
    return apply_rules(raw, rules, "_").select(
        *passthrough_cols, *cleaned_cols, error.alias("error")
    )
