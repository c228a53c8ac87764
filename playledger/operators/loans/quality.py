"""Data quality reports for loan applications: field profiles, rejection reasons and drift."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    length,
    lit,
    ln,
    percentile_approx,
    size,
    struct,
    when,
    zip_with,
)

from playledger.functions.figures import grade_or_unknown, parse_percent
from playledger.functions.times import utc_date
from playledger.operators.loans.cleaning import (
    RULE_SETS,
    has_invalid_field,
    apply_rules,
)
from playledger.operators.loans.features import sql_double
from playledger.operators.ordering import with_preceding_aggregates
from playledger.schemas import APPLICATION_FIELDS
from playledger.workspace import materialize_with_metrics

MAIN_INPUTS = ("annual_inc", "bc_open_to_buy", "bc_util", "int_rate", "loan_amnt")

_BINS = 10
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_QUANTILE_ACCURACY = 2000


def _count_where(condition: Column) -> Column:
    """Sum ``count`` over the distinct values that match ``condition``."""
    return F.sum(when(condition, col("count")).otherwise(0))


def profile_fields(applications: DataFrame) -> DataFrame:
    """Profile missing values, cardinality, length and numeric range per field, parsing each distinct value once."""
    value_counts = (
        applications.unpivot([], APPLICATION_FIELDS, "field", "value")
        .groupBy("field", "value")
        .count()
    )
    value, number = col("value"), col("number")
    return (
        value_counts.withColumn("number", parse_percent(value))
        .groupBy("field")
        .agg(
            _count_where(value.isNull()).alias("nulls"),
            _count_where(value == "").alias("empties"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            _count_where(number.isNotNull()).alias("numeric_values"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )
    )


def reject_report(applications: DataFrame) -> DataFrame:
    """Report validation failures, single-field failures and the most frequent invalid value per rule set and field."""
    stack_args = []
    for name, rules in RULE_SETS.items():
        applications = apply_rules(applications, rules, f"{name}_")
        field_errors = [
            f"if({name}_{field} IS NULL, ('{field}' AS field, {field} AS value), NULL)"
            for field in rules
        ]
        stack_args.append(f"'{name}', array_compact(array({', '.join(field_errors)}))")

    rejected = applications.filter(
        reduce(
            or_,
            [has_invalid_field(rules, f"{name}_") for name, rules in RULE_SETS.items()],
        )
    )
    failure_counts = (
        rejected.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (rules, found)"
        )
        .select("rules", (size("found") == 1).alias("alone"), inline("found"))
        .groupBy("rules", "field", "value")
        .agg(count("*").alias("faults"), count_if("alone").alias("sole_faults"))
    )
    top_value = F.min(when(col("value").isNotNull(), struct(-col("faults"), "value")))[
        "value"
    ]
    return failure_counts.groupBy("rules", "field").agg(
        F.sum("faults").alias("faults"),
        F.sum("sole_faults").alias("sole_faults"),
        top_value.alias("top_value"),
    )


def compute_input_quantiles(cleaned: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the main inputs per grade, using mergeable sketches with 0.05% rank error."""
    probabilities = list(_QUANTILES.values())
    sketches = [
        percentile_approx(name, probabilities, _QUANTILE_ACCURACY).alias(name)
        for name in MAIN_INPUTS
    ]
    return (
        cleaned.groupBy(grade_or_unknown(col("grade")).alias("grade"))
        .agg(count("*").alias("loans"), *sketches)
        .unpivot(["grade", "loans"], MAIN_INPUTS, "field", "estimates")
        .select(
            "grade",
            "field",
            "loans",
            *[get("estimates", i).alias(name) for i, name in enumerate(_QUANTILES)],
        )
    )


def _decile_edges(value_counts: DataFrame, row_count: int) -> dict[str, list[float]]:
    """Compute each field's nine exact decile boundaries from its value counts."""
    decile_ranks = lit([-(-decile * row_count // _BINS) for decile in range(1, _BINS)])
    ranked = with_preceding_aggregates(
        value_counts, "field", ["value"], sums={"below": col("count")}
    )
    matched_ranks = F.filter(
        decile_ranks, lambda x: x.between(col("below") + 1, col("below") + col("count"))
    )
    edges = {field: [] for field in MAIN_INPUTS}
    for field, value, _ in sorted(
        ranked.select("field", "value", explode(matched_ranks)).collect()
    ):
        edges[field].append(value)
    return edges


def compute_feed_drift(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the daily population stability index (PSI) of each main input in the cleaned feed against the archive."""
    value_counts = (
        archive.unpivot([], MAIN_INPUTS, "field", "value")
        .groupBy("field", "value")
        .count()
    )
    value_counts, metrics = materialize_with_metrics(
        value_counts, values=F.sum("count")
    )
    cases = [
        f"WHEN '{field}' THEN "
        + " + ".join(["0", *[f"int(value > {sql_double(edge)})" for edge in edges]])
        for field, edges in _decile_edges(
            value_counts, (metrics["values"] or 0) // len(MAIN_INPUTS)
        ).items()
    ]

    def compute_bin_shares(values: DataFrame, *keys: str) -> DataFrame:
        smoothed = [
            (_count_where(col("bin") == index) + 1) / (F.sum("count") + _BINS)
            for index in range(_BINS)
        ]
        binned = values.withColumn("bin", expr(f"CASE field {' '.join(cases)} END"))
        return binned.groupBy(*keys, "field").agg(
            F.sum("count").alias("messages"), array(*smoothed).alias("shares")
        )

    baseline = compute_bin_shares(value_counts).select(
        "field", col("shares").alias("expected")
    )
    dated_feed = feed.withColumns(
        {"day": utc_date(col("received_at")), "count": lit(1)}
    )
    daily_shares = compute_bin_shares(
        dated_feed.unpivot(["day", "count"], MAIN_INPUTS, "field", "value"), "day"
    )
    psi_terms = zip_with(
        "shares",
        "expected",
        lambda actual, expected: (actual - expected) * ln(actual / expected),
    )
    psi = aggregate(psi_terms, lit(0.0), lambda acc, x: acc + x)
    return daily_shares.join(broadcast(baseline), "field").select(
        "day", "field", "messages", psi.alias("psi")
    )
