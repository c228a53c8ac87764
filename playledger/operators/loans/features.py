"""Build model feature vectors by overriding template defaults with an application's values."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, expr

from playledger.functions import figures
from playledger.functions.columns import let
from playledger.operators.skew import join_dimension

MAX_FEATURES = 100_000

COPIED_FIELDS = (
    "bc_open_to_buy",
    "total_il_high_credit_limit",
    "dti",
    "annual_inc",
    "bc_util",
    "loan_amnt",
)
TERM_FEATURES = ("term_ 36 months", "term_ 60 months")

# Other fields with template features, grouped by encoding: numeric, frequency or one-hot.
NUMBER_FIELDS = (
    "dti",
    "funded_amnt",
    "installment",
    "revol_bal",
    "revol_util",
    "open_acc",
    "delinq_2yrs",
)
FREQUENCY_FIELDS = ("zip_code", "addr_state", "emp_title")
CATEGORY_FIELDS = tuple(
    "term home_ownership purpose addr_state initial_list_status last_credit_pull_d application_type".split()
)

Features = Mapping[str, Column]


def get_template_defaults(template: DataFrame) -> dict[str, float | None]:
    """Return each feature's default value in slot order. Null and NaN defaults become None."""
    rows = (
        template.orderBy("slot")
        .select("feature", "default_value")
        .take(MAX_FEATURES + 1)
    )
    if len(rows) > MAX_FEATURES:
        raise ValueError(f"a template may have at most {MAX_FEATURES} features")
    return {
        feature: None if value is None or math.isnan(value) else value
        for feature, value in rows
    }


def sql_double(value: float | None) -> str:
    """Format ``value`` as a SQL double without losing precision. None becomes a typed NULL."""
    if value is not None and math.isfinite(value):
        return f"{value!r}D"
    return "double(NULL)" if value is None else f"double('{value}')"


def scorer_features(prefix: str = "") -> dict[str, Column]:
    """Build the scorer's ten feature expressions from the cleaned columns whose names start with ``prefix``."""

    def as_double(field: str) -> Column:
        return col(prefix + field).cast("double")

    return {
        **{field: as_double(field) for field in COPIED_FIELDS},
        "int_rate": figures.percent_to_fraction(as_double("int_rate")),
        "funded_amnt": figures.funded_amount(
            as_double("fund_rate"), as_double("loan_amnt")
        ),
        **dict(zip(TERM_FEATURES, figures.term_indicators(as_double("term")))),
    }


def build_features(cleaned: DataFrame, template: DataFrame) -> DataFrame:
    """Add the full feature vector as a ``features`` array with one value per slot."""
    features = scorer_features()
    aliases = {feature: f"_feature{index}" for index, feature in enumerate(features)}
    slots = [
        aliases.get(feature) or sql_double(default)
        for feature, default in get_template_defaults(template).items()
    ]
    feature_vector = (
        expr(f"array({', '.join(slots)})").cast("array<double>").alias("features")
    )
    with_features = cleaned.withColumns(
        {aliases[feature]: value for feature, value in features.items()}
    )
    return with_features.select(*cleaned.columns, feature_vector)


def with_frequencies(
    applications: DataFrame, fields: Sequence[str] = FREQUENCY_FIELDS
) -> DataFrame:
    """Add ``FIELD_freq``: the number of applications with the same value, or null if the value is null or empty."""
    encoded = applications
    for field in fields:
        counts = (
            applications.filter(col(field) != "")
            .groupBy(field)
            .agg(count("*").alias(f"{field}_freq"))
        )
        encoded = join_dimension(encoded, counts, field, "left")
    return encoded


def encode_indicators(applications: DataFrame, template: DataFrame) -> DataFrame:
    """Return one row per application and non-empty categorical field, with its one-hot ``slot`` (null if unmatched)."""
    values = applications.unpivot(
        "application_id", CATEGORY_FIELDS, "field", "value"
    ).filter(col("value") != "")
    features = values.select(
        "application_id", "field", concat_ws("_", "field", "value").alias("feature")
    )
    return join_dimension(
        features, template.select("feature", "slot"), "feature", "left"
    ).select(*features.columns, "slot")


def raw_field_features(feature_names: set[str]) -> dict[str, Column]:
    """Build the requested features that derive from raw fields and frequencies, excluding the term indicators."""
    features = {
        name: col(field).eqNullSafe(name.removeprefix(f"{field}_")).cast("double")
        for field in CATEGORY_FIELDS
        for name in sorted(feature_names)
        if name.startswith(f"{field}_") and field != "term"
    }
    # ``let`` stops codegen from combining these with the cleaning rules into a method too large for the JVM.
    features |= {
        field: let(col(field), figures.parse_percent) for field in NUMBER_FIELDS
    }
    features |= {
        f"{field}_freq": col(f"{field}_freq").cast("double")
        for field in FREQUENCY_FIELDS
    }
    return {name: value for name, value in features.items() if name in feature_names}
