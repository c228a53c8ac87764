"""Reports on the scored archive: volumes and expected returns, model backtests, and member history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from playledger.functions.figures import grade_or_unknown, is_finite
from playledger.functions.times import DAY, add_seconds, utc_month
from playledger.operators.ordering import assign_row_numbers, with_preceding_aggregates
from playledger.workspace import materialize

RECENT_SECONDS = 30 * DAY

_LOAN_TERMS = ("loan_amnt", "funded_amnt", "term", "int_rate", "annual_inc")


def portfolio_summary(scored: DataFrame) -> DataFrame:
    """Aggregate funded volume and expected return by month and grade, with subtotals labelled ``all``."""
    month = coalesce(utc_month(col("applied_at")), lit("unknown"))
    funded = col("funded_amnt").cast("bigint")
    per_member = scored.groupBy(
        month.alias("month"), grade_or_unknown(col("grade")).alias("grade"), "member_id"
    ).agg(
        count("*").alias("loans"),
        F.sum(funded).alias("funded"),
        F.sum(funded * col("score")).alias("expected"),
    )
    totals = per_member.cube("month", "grade").agg(
        F.sum("loans").alias("loans"),
        count_distinct("member_id").alias("members"),
        F.sum("funded").alias("funded_total"),
        F.sum("expected").alias("expected_return"),
    )
    # A cube over empty input has no grand total, so union in a row of zeros.
    zero_row = scored.sparkSession.range(1, numPartitions=1).selectExpr(
        "'all'", "'all'", "0", "0", "0", "0D"
    )
    aggs = [F.sum(name).alias(name) for name in totals.columns[2:]]
    totals = totals.fillna("all").union(zero_row).groupBy("month", "grade").agg(*aggs)
    return totals.withColumn(
        "expected_rate", try_divide("expected_return", "funded_total")
    )


def backtest(scored: DataFrame) -> DataFrame:
    """Compare predicted and realised returns of settled loans by score decile."""
    settled = materialize(
        scored.filter(is_finite(col("roi"))).select("application_id", "score", "roi")
    )
    ranked, loan_count = assign_row_numbers(
        settled, ["score", "application_id"], "number"
    )
    return ranked.groupBy(
        expr(f"int(1 + 10 * number div {max(loan_count, 1)})").alias("decile")
    ).agg(
        count("*").alias("loans"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        avg("score").alias("mean_score"),
        avg("roi").alias("mean_roi"),
        sqrt(avg((col("score") - col("roi")) ** 2)).alias("rmse"),
        count_if(col("roi") < 0).alias("losses"),
    )


def member_history(cleaned: DataFrame) -> DataFrame:
    """For each dated application, aggregate the member's prior applications and flag a repeat of the previous one.

    Each application also emits an expiry event when it leaves the lookback window. This turns the rolling count into
    a cumulative sum like the others, so it can be split across partitions however many applications a member has.
    """
    loans = cleaned.select(
        "application_id", "member_id", "applied_at", struct(*_LOAN_TERMS).alias("terms")
    )
    dated_loans = materialize(loans.filter(col("applied_at").isNotNull()))
    is_application = col("expired") == 0
    events = dated_loans.withColumn("expired", explode(lit([0, 1]))).select(
        "member_id",
        add_seconds(col("applied_at"), col("expired") * RECENT_SECONDS).alias("at"),
        "expired",
        "application_id",
        when(is_application, col("terms")).alias("terms"),
    )
    history = with_preceding_aggregates(
        events,
        "member_id",
        ["at", "expired", "application_id"],
        sums={
            "prior_count": 1 - col("expired"),
            "prior_funded": col("terms.funded_amnt").cast("bigint"),
            "prior_30d": 1 - 2 * col("expired"),
        },
        maxima={
            "previous": when(is_application, struct("at", "application_id", "terms"))
        },
    )
    is_repeat = col("terms").eqNullSafe(col("previous.terms")).alias("is_repeat")
    return history.filter(is_application).select(
        "application_id",
        "member_id",
        "prior_count",
        "prior_funded",
        "prior_30d",
        is_repeat,
    )
