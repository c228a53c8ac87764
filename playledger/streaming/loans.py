"""Streaming jobs over loan applications.

The topic may redeliver a message at any time, so message ids are kept in state without a watermark. Messages are
projected to a few small columns before the deduplication shuffle.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    rint,
    struct,
    when,
)

from playledger.functions.times import HOUR, add_seconds, utc_floor
from playledger.operators.loans.cleaning import INTEGER_RULES, TEXT_RULES, clean
from playledger.operators.loans.feed import (
    SCORER_FIELDS,
    parse_with_dedupe_key,
    parse_applications,
)
from playledger.operators.loans.scoring import (
    PREDICTION_SCHEMA,
    to_prediction_records,
    score_with_model,
    score_with_service,
)
from playledger.operators.loans.training import (
    MODEL_FIELDS,
    load_return_model,
    predict_returns,
)
from playledger.operators.loans.trees import TreeModel
from playledger.operators.rejects import filter_accepted
from playledger.sources.remote import Service
from playledger.sources.warehouse import PARQUET, TAB_SEPARATED, bucketed_orc
from playledger.streaming.batches import (
    DEFAULT_INTERVAL,
    Destination,
    StreamingJob,
    append_with_rejects,
    append_files,
    deduplicate_stream,
    upsert_aggregate,
    deduplicate_by_aggregation,
)

MEMBER_BUCKETS = 8
LATE_AFTER_SECONDS = 600


def _select_output_columns(validated_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``message_id``, the given columns and ``error``, retaining the payload only for rejected messages."""
    rejected_payload = when(col("error").isNotNull(), col("msg_value")).alias(
        "msg_value"
    )
    return validated_df.select("message_id", rejected_payload, *columns, "error")


def _score_messages(
    messages: DataFrame, template: DataFrame, nodes: DataFrame, *extra_columns: str
) -> DataFrame:
    scored_df = score_with_model(
        clean(parse_applications(messages), TEXT_RULES),
        TreeModel.from_tables(template, nodes),
    )
    return _select_output_columns(
        scored_df,
        "member_id",
        "annual_inc",
        "funded_amnt",
        "score",
        "status",
        *extra_columns,
    )


def _score_and_deduplicate(
    messages: DataFrame, template: DataFrame, nodes: DataFrame
) -> DataFrame:
    return deduplicate_stream(
        _score_messages(messages, template, nodes, "sent_at", "received_at"),
        "message_id",
    )


def stream_score_with_model(
    messages: DataFrame,
    template: DataFrame,
    nodes: DataFrame,
    destination: Destination,
    interval: str | None = DEFAULT_INTERVAL,
    num_buckets: int = MEMBER_BUCKETS,
    include_message_id: bool = False,
) -> StreamingJob:
    """Clean messages with ``TEXT_RULES``, score them with the tree model and append to an ORC table bucketed by member.

    With ``include_message_id``, the table also stores each prediction's ``message_id`` for traceability.
    """
    scored_df = deduplicate_by_aggregation(
        _score_messages(messages, template, nodes), "message_id"
    )
    predictions_df = to_prediction_records(scored_df, "message_id", "msg_value")
    schema = (
        f"{PREDICTION_SCHEMA}, message_id BIGINT"
        if include_message_id
        else PREDICTION_SCHEMA
    )
    return append_with_rejects(
        predictions_df,
        destination,
        schema,
        bucketed_orc("member_id", num_buckets),
        interval,
    )


def stream_score_with_service(
    messages: DataFrame,
    service: Service,
    destination: Destination,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingJob:
    """Clean messages with ``INTEGER_RULES``, score each new one via ``service`` and append to a tab-separated table."""
    cleaned_df = clean(parse_applications(messages, drop_non_ascii=True), INTEGER_RULES)
    cleaned_df = deduplicate_by_aggregation(
        _select_output_columns(cleaned_df, *SCORER_FIELDS), "message_id"
    )
    predictions_df = to_prediction_records(
        score_with_service(cleaned_df, service, SCORER_FIELDS),
        "message_id",
        "msg_value",
    )
    return append_with_rejects(
        predictions_df, destination, PREDICTION_SCHEMA, TAB_SEPARATED, interval
    )


def stream_predict_returns(
    messages: DataFrame,
    model_folder: str,
    destination: Destination,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingJob:
    """Predict the ROI of every well-formed application with the trained model saved in ``model_folder``."""
    model = load_return_model(messages.sparkSession, model_folder)
    parsed_df = deduplicate_by_aggregation(
        _select_output_columns(
            parse_applications(messages, MODEL_FIELDS), *MODEL_FIELDS
        ),
        "message_id",
    )
    schema = "message_id BIGINT, grade STRING, predicted_roi DOUBLE"
    return append_with_rejects(
        parsed_df,
        destination,
        schema,
        PARQUET,
        interval,
        partial(predict_returns, model=model),
    )


def stream_hourly_scores(
    messages: DataFrame,
    template: DataFrame,
    nodes: DataFrame,
    folder: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingJob:
    """Maintain volume, rejections, late arrivals and mean score per event-time hour. Late data is never dropped."""
    is_accepted = col("error").isNull()
    # Scores scaled to whole thousandths sum exactly, so the mean does not depend on micro-batch boundaries.
    scaled_score = when(is_accepted, rint(col("score") * 1000))
    hourly_stats_df = (
        _score_and_deduplicate(messages, template, nodes)
        .groupBy(
            utc_floor(coalesce("sent_at", "received_at"), HOUR).alias("hour_start")
        )
        .agg(
            count("*").alias("messages"),
            count("error").alias("rejected"),
            count_if(
                col("received_at") > add_seconds(col("sent_at"), LATE_AFTER_SECONDS)
            ).alias("late"),
            F.sum(
                when(is_accepted, col("funded_amnt").cast("bigint")).otherwise(0)
            ).alias("funded_total"),
            (avg(scaled_score) / 1000).alias("mean_score"),
        )
    )
    return upsert_aggregate(hourly_stats_df, ["hour_start"], folder, interval)


def stream_member_scores(
    messages: DataFrame,
    template: DataFrame,
    nodes: DataFrame,
    folder: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingJob:
    """Maintain each member's totals and the prediction for their most recently sent application."""
    latest_prediction = F.max(
        struct(coalesce("sent_at", "received_at").alias("at"), "message_id", "score")
    )
    member_stats_df = (
        filter_accepted(_score_and_deduplicate(messages, template, nodes))
        .groupBy("member_id")
        .agg(
            count("*").alias("applications"),
            F.sum(col("funded_amnt").cast("bigint")).alias("funded_total"),
            *[
                latest_prediction[field].alias(f"last_{field}")
                for field in ("message_id", "at", "score")
            ],
        )
    )
    return upsert_aggregate(member_stats_df, ["member_id"], folder, interval)


def stream_deduplicate_applications(
    messages: DataFrame, folder: str, interval: str | None = DEFAULT_INTERVAL
) -> StreamingJob:
    """Write each application exactly once, regardless of the time between duplicate deliveries."""
    deduplicated_df = deduplicate_stream(
        parse_with_dedupe_key(messages, ["member_id", "loan_amnt"]), "dedupe_key"
    )
    return append_files(deduplicated_df, f"{folder}/applications", interval)
