"""Batch jobs for loan applications: publishing, cleaning, encoding, scoring, reporting and training."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playledger.functions.times import utc_midnight
from playledger.operators.loans import (
    export,
    features,
    feed,
    portfolio,
    quality,
    scoring,
    training,
)
from playledger.operators.loans.cleaning import (
    INTEGER_RULES,
    TEXT_RULES,
    RuleSet,
    clean,
)
from playledger.operators.loans.feed import SCORER_FIELDS
from playledger.operators.loans.trees import TreeModel
from playledger.operators.rejects import filter_accepted
from playledger.plans.replay import CallTables, store_initial_calls
from playledger.plans.warehouse import load_with_rejects
from playledger.sources import files
from playledger.sources.inputs import read_input, read_inputs
from playledger.sources.remote import Service
from playledger.sources.topics import FolderTopic, Topic
from playledger.sources.warehouse import Warehouse
from playledger.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)

log = logging.getLogger(__name__)

# Train/test split for the return model: applications before this date form the training set.
TRAINING_CUTOFF = "2023-10-01"

USUAL_TERMS = (36, 60)


def _read_applications(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return read_input(spark, data_dir, "loan_applications").select(
        "application_id", *extra, *SCORER_FIELDS
    )


def _read_cleaned_applications(
    spark: SparkSession, data_dir: str, *extra: str
) -> DataFrame:
    return filter_accepted(
        clean(_read_applications(spark, data_dir, *extra), TEXT_RULES)
    )


def load_tree_model(spark: SparkSession, data_dir: str) -> TreeModel:
    """Load the scoring model from the feature template and model node tables."""
    return TreeModel.from_tables(
        *read_inputs(spark, data_dir, "feature_template", "model_nodes")
    )


def _publish(
    records: DataFrame, output_dir: str | None, topic: Topic | None
) -> DataFrame:
    records = materialize(records)
    (
        topic
        or FolderTopic(
            f"{resolve_output_folder(records.sparkSession, output_dir)}/topic"
        )
    ).publish(records)
    return records


def loan_feed_publish_plain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish the fetched payloads as unkeyed single-line records to ``topic`` (default: a folder)."""
    return _publish(
        feed.to_unkeyed_records(read_input(spark, data_dir, "loan_messages")),
        output_dir,
        topic,
    )


def loan_feed_publish_keyed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish the fetched payloads, keyed by sequence number, to ``topic`` (default: a folder)."""
    return _publish(
        feed.to_keyed_records(read_input(spark, data_dir, "loan_messages")),
        output_dir,
        topic,
    )


def loan_parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the scorer's eleven string fields from each distinct feed message and flag malformed messages."""
    parsed = feed.parse_applications(read_input(spark, data_dir, "loan_messages"))
    return parsed.select(
        "message_id", col("error").isNull().alias("parsed"), *SCORER_FIELDS
    ).distinct()


def _clean_and_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: str,
    rules: RuleSet,
) -> DataFrame:
    validated = clean(_read_applications(spark, data_dir), rules)
    return load_with_rejects(
        Warehouse(spark, output_dir), table, validated, "application_id"
    )


def loan_clean_integer_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the archive with the integer rules, which coerce unparseable credit values to 0, and store the rejects."""
    return _clean_and_load(
        spark, data_dir, output_dir, "cleaned_by_integer_rules", INTEGER_RULES
    )


def loan_clean_text_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the archive with the text rules, which keep decimals and reject unparseable values, and store the rejects."""
    return _clean_and_load(
        spark, data_dir, output_dir, "cleaned_by_text_rules", TEXT_RULES
    )


def loan_build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each accepted application's full feature set from the template and its ten cleaned values."""
    feature_rows = features.build_features(
        _read_cleaned_applications(spark, data_dir),
        read_input(spark, data_dir, "feature_template"),
    )
    return feature_rows.select("application_id", "features")


def loan_frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode each application's postal area, state and job title."""
    encoded = features.with_frequencies(
        read_input(spark, data_dir, "loan_applications")
    )
    return encoded.select(
        "application_id", *[f"{field}_freq" for field in features.FREQUENCY_FIELDS]
    )


def loan_indicator_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each application's categories to the template's one-hot indicators and report unknown categories."""
    return features.encode_indicators(
        *read_inputs(spark, data_dir, "loan_applications", "feature_template")
    )


def loan_score_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the full archive with the tree model, as the streaming job would, and store predictions and rejects."""
    scored = scoring.score_with_model(
        clean(_read_applications(spark, data_dir), TEXT_RULES),
        load_tree_model(spark, data_dir),
    )
    records = scoring.to_prediction_records(scored, "application_id")
    return load_with_rejects(
        Warehouse(spark, output_dir), "archive_predictions", records, "application_id"
    )


def loan_score_by_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Score the archive with ``service`` (default: an in-process service supporting the two standard loan terms).

    Failed calls are stored for retry by :func:`playledger.plans.replay.replay_failed_calls`.
    """
    service = service or scoring.in_process_service(
        load_tree_model(spark, data_dir), USUAL_TERMS
    )
    tables = CallTables.open(Warehouse(spark, output_dir))
    store_initial_calls(
        scoring.score_with_service(
            clean(_read_applications(spark, data_dir), TEXT_RULES), service
        ),
        tables,
    )
    return tables.predictions.read().drop("attempts")


def loan_score_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each score changes when the applicant's actual values replace overrides and defaults."""
    return scoring.score_with_all_features(
        read_input(spark, data_dir, "loan_applications"),
        load_tree_model(spark, data_dir),
    )


def loan_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the feature with the largest impact on each application's score."""
    return scoring.explain_scores(
        _read_cleaned_applications(spark, data_dir), load_tree_model(spark, data_dir)
    )


def loan_rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications whose validation result or score differs between the two cleaning rule sets."""
    return scoring.compare_rule_sets(
        _read_applications(spark, data_dir), load_tree_model(spark, data_dir)
    )


def loan_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and values that cause rejections under each cleaning rule set."""
    return quality.reject_report(_read_applications(spark, data_dir))


def loan_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw field in the archive: missing values, cardinality, length and numeric range."""
    return quality.profile_fields(read_input(spark, data_dir, "loan_applications"))


def approx_loan_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the scorer's main features per grade."""
    return quality.compute_input_quantiles(
        _read_cleaned_applications(spark, data_dir, "grade")
    )


def loan_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in the feed's main features, using the archive as the baseline."""
    accepted = filter_accepted(
        clean(
            feed.parse_applications(read_input(spark, data_dir, "loan_messages")),
            TEXT_RULES,
        )
    )
    deduplicated = accepted.select(
        "message_id", "received_at", *quality.MAIN_INPUTS
    ).distinct()
    return quality.compute_feed_drift(
        _read_cleaned_applications(spark, data_dir), deduplicated
    )


def scored_archive(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Return the applications that pass the text rules, with their ``score`` and the ``extra`` raw columns."""
    return scoring.score_with_model(
        _read_cleaned_applications(spark, data_dir, *extra),
        load_tree_model(spark, data_dir),
    )


def loan_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and realised returns by score decile."""
    return portfolio.backtest(scored_archive(spark, data_dir, "roi"))


def loan_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report funded volume and expected return by month and grade, with subtotals."""
    return portfolio.portfolio_summary(
        scored_archive(spark, data_dir, "applied_at", "grade")
    )


def loan_member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the member's prior applications for each application and flag duplicate submissions."""
    return portfolio.member_history(
        _read_cleaned_applications(spark, data_dir, "applied_at")
    )


def train_and_save(
    applications: DataFrame, folder: str, cutoff: str = TRAINING_CUTOFF
) -> training.ReturnModel:
    """Train the return model on applications submitted before ``cutoff`` and save it to ``folder``."""
    model = training.train_return_model(
        applications.filter(col("applied_at") < utc_midnight(cutoff))
    )
    training.save_return_model(applications.sparkSession, model, folder)
    return model


def loan_train_return_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a boosted return model on settled loans, then score applications on or after ``cutoff``."""
    applications = read_input(spark, data_dir, "loan_applications")
    model = train_and_save(
        applications, f"{resolve_output_folder(spark, output_dir)}/return_model", cutoff
    )
    predictions = training.predict_returns(
        applications.filter(col("applied_at") >= utc_midnight(cutoff)), model
    )
    predictions, metrics = materialize_with_metrics(
        predictions.select("application_id", "roi", "predicted_roi"),
        error=training.prediction_rmse(),
    )
    log.info(
        "root mean squared error on the applications from %s on: %s",
        cutoff,
        metrics["error"],
    )
    return predictions


def loan_export_model_nodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Export the saved return model as a feature template and nodes for the tree scorer, and return the nodes.

    A model is trained only if ``output_dir`` has none. The export is validated on applications on or after ``cutoff``.
    """
    applications = read_input(spark, data_dir, "loan_applications")
    folder = resolve_output_folder(spark, output_dir)
    if not files.last_complete_folder(spark, model_folder := f"{folder}/return_model"):
        train_and_save(applications, model_folder, cutoff)
    holdout = applications.filter(col("applied_at") >= utc_midnight(cutoff))
    return export.describe_export(
        spark,
        export.export_return_model(
            model_folder, f"{folder}/return_model_export", holdout
        ),
    )
