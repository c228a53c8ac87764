"""Streaming jobs that read files from a data directory.

Each job processes the available files and returns its output table. Rerunning with the same ``output_dir`` processes
only new files. With a trigger ``interval``, such as ``"2 seconds"``, the job keeps running instead.
"""

from pyspark.sql import DataFrame, SparkSession

from playledger.operators.loans.scoring import in_process_service
from playledger.plans.loans import train_and_save, load_tree_model
from playledger.plans.model import load_or_train_model, training_triples
from playledger.sources import files
from playledger.sources.inputs import read_input, read_inputs, stream_input
from playledger.sources.remote import Service
from playledger.sources.serving import get_serving_store
from playledger.sources.warehouse import Warehouse
from playledger.streaming import crawl, loans, recommender
from playledger.streaming.batches import Destination
from playledger.workspace import resolve_output_folder


def _read_scorer_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    model_tables = read_inputs(spark, data_dir, "feature_template", "model_nodes")
    return [stream_input(spark, data_dir, "loan_messages"), *model_tables]


def loan_stream_score_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    reset: bool = False,
    buckets: int = loans.MEMBER_BUCKETS,
) -> DataFrame:
    """Score streamed applications with the tree model and append the predictions to a bucketed ORC table.

    ``buckets`` takes effect only when the table is created or reset.
    """
    destination = Destination(Warehouse(spark, output_dir), "model_scores", reset)
    return loans.stream_score_with_model(
        *_read_scorer_inputs(spark, data_dir), destination, interval, buckets
    ).finish()


def loan_stream_score_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    reset: bool = False,
    service: Service | None = None,
) -> DataFrame:
    """Score streamed applications through a service and append the predictions to a tab-separated table."""
    service = service or in_process_service(load_tree_model(spark, data_dir))
    destination = Destination(Warehouse(spark, output_dir), "service_scores", reset)
    messages = stream_input(spark, data_dir, "loan_messages")
    return loans.stream_score_with_service(
        messages, service, destination, interval
    ).finish()


def stream_loan_score_trained(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    reset: bool = False,
) -> DataFrame:
    """Score streamed applications with the saved return model, training it first if none exists."""
    warehouse = Warehouse(spark, output_dir)
    model_folder = f"{warehouse.folder}/return_model"
    if not files.last_complete_folder(spark, model_folder):
        train_and_save(read_input(spark, data_dir, "loan_applications"), model_folder)
    messages = stream_input(spark, data_dir, "loan_messages")
    destination = Destination(warehouse, "returns", reset)
    return loans.stream_predict_returns(
        messages, model_folder, destination, interval
    ).finish()


def stream_loan_hourly_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate hourly scoring metrics by send time: volume, rejections, latency and predicted return."""
    folder = f"{resolve_output_folder(spark, output_dir)}/hourly_scores"
    return loans.stream_hourly_scores(
        *_read_scorer_inputs(spark, data_dir), folder, interval
    ).finish()


def stream_member_latest_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of each member's running totals and latest prediction."""
    folder = f"{resolve_output_folder(spark, output_dir)}/member_scores"
    return loans.stream_member_scores(
        *_read_scorer_inputs(spark, data_dir), folder, interval
    ).finish()


def stream_loan_drop_resends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate streamed applications to handle producer retries and topic replays."""
    folder = f"{resolve_output_folder(spark, output_dir)}/first_deliveries"
    return loans.stream_deduplicate_applications(
        stream_input(spark, data_dir, "loan_messages"), folder, interval
    ).finish()


def stream_crawl_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest valid response per account and endpoint from the crawl stream."""
    folder = f"{resolve_output_folder(spark, output_dir)}/newest_replies"
    return crawl.stream_latest_responses(
        stream_input(spark, data_dir, "api_responses"), folder, interval
    ).finish()


def stream_now_playing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Rank the games that accounts are observed playing, over one-day windows that slide every six hours."""
    folder = f"{resolve_output_folder(spark, output_dir)}/now_playing"
    return crawl.stream_now_playing(
        stream_input(spark, data_dir, "api_responses"), folder, interval
    ).finish()


def stream_popular_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the published global game ranking as newly crawled libraries replace the stored ones."""
    folder = resolve_output_folder(spark, output_dir)
    stored_libraries = read_input(spark, data_dir, "owned_games")
    responses = stream_input(spark, data_dir, "api_responses")
    store = get_serving_store(spark, folder)
    return recommender.stream_popular_games(
        responses, stored_libraries, store, f"{folder}/popular_games", interval
    ).finish()


def stream_recommend_fresh_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Recommend games to newly crawled accounts from streamed recent playtime, without retraining the saved model."""
    folder = resolve_output_folder(spark, output_dir)
    responses = stream_input(spark, data_dir, "api_responses")
    model = load_or_train_model(spark, data_dir, folder)
    return recommender.stream_user_recommendations(
        responses, model, f"{folder}/fresh_user_lists", interval
    ).finish()


def stream_update_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the saved model's user and game factors from streamed recent playtime, and return them."""
    output_root = resolve_output_folder(spark, output_dir)
    folder = f"{output_root}/incremental_model"
    user_index = read_input(spark, data_dir, "user_index")
    base_model = load_or_train_model(spark, data_dir, output_root)
    model = recommender.IncrementalFactorModel(
        base_model, training_triples(spark, data_dir), user_index, folder
    )
    responses = stream_input(spark, data_dir, "api_responses")
    return recommender.stream_update_factors(
        responses, model, folder, interval
    ).finish()
