"""Crawl a game community, recommend games and score loan applications on Spark."""

import ast
import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import Any, get_args

from pyspark.sql import SparkSession

from playledger.operators.crawl.requests import LISTING_PAGES, Site
from playledger.operators.loans.scoring import PREDICTION_SCHEMA
from playledger.plans.crawl import CrawlSource, run_crawl
from playledger.plans.predictions import LAYOUTS
from playledger.plans.registry import Job, all_jobs
from playledger.plans.replay import SERVICE_TABLE, CallTables, replay_failed_calls
from playledger.plans.serving import (
    GLOBAL_TABLE,
    PERSONAL_TABLE,
    RecommenderFiles,
    crawl_and_recommend,
    run_recommender,
)
from playledger.plans.warehouse import (
    load_catalog_file,
    load_json_table,
    load_warehouse,
)
from playledger.schemas import INPUT_SCHEMAS, PROFILE_SCHEMA
from playledger.session import build_session
from playledger.sources.inputs import read_inputs
from playledger.sources.remote import http_service, http_transport
from playledger.sources.serving import get_serving_store
from playledger.sources.topics import FolderTopic, KafkaTopic
from playledger.sources.warehouse import TARGET_FILE_BYTES, Warehouse
from playledger.streaming.batches import DEFAULT_INTERVAL, Destination
from playledger.streaming.loans import (
    MEMBER_BUCKETS,
    stream_score_with_model,
    stream_score_with_service,
)

API_KEY_VARIABLE = "PLAYLEDGER_API_KEY"

_CRAWL_FILE_SCHEMAS = {
    "user_summaries": PROFILE_SCHEMA,
    **{
        name: INPUT_SCHEMAS[name]
        for name in ("user_index", "owned_games", "friend_lists", "recent_games")
    },
}


def _parse_job_options(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """``NAME=VALUE`` texts as keyword arguments. A value is a Python literal unless the parameter takes text."""
    parameters = inspect.signature(job).parameters
    options = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in parameters:
            raise SystemExit(f"{job.__name__} has no option {name}")
        declared = parameters[name].annotation
        options[name] = (
            text if str in (declared, *get_args(declared)) else ast.literal_eval(text)
        )
    return options


def _list_jobs() -> None:
    for name, job in all_jobs().items():
        options = "".join(
            f" [{option}=]" for option in list(inspect.signature(job).parameters)[2:]
        )
        print(f"{name}{options}\n    {job.__doc__.splitlines()[0]}")


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run one of the listed jobs over the tables in a data folder."""
    job = all_jobs()[args.job]
    result = job(spark, args.data_dir, **_parse_job_options(job, args.options))
    if args.save:
        result.write.save(args.save, args.format)
    else:
        result.show(truncate=60)


def _create_live_source(spark: SparkSession, args: Namespace) -> CrawlSource:
    key = (
        {"key": os.environ[API_KEY_VARIABLE]} if API_KEY_VARIABLE in os.environ else {}
    )
    site = Site(args.listing_prefix, args.profile_prefix, args.api_prefix)
    return CrawlSource.live(
        spark, site, http_transport(), http_transport(key), args.pages, args.parallel
    )


def _crawl(spark: SparkSession, args: Namespace) -> None:
    """Crawl a live site and write the user index and the four files of user data."""
    run_crawl(_create_live_source(spark, args), args.output_dir)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Crawl a live site, recommend from what was found and replace both of the dashboard's tables."""
    source = _create_live_source(spark, args)
    store = get_serving_store(spark, args.serving_dir)
    tables = args.global_table, args.personal_table
    crawl_and_recommend(
        spark,
        source,
        args.catalog,
        args.work_dir,
        store,
        *tables,
        args.sample_user,
        args.resume,
    )


def _stock(spark: SparkSession, args: Namespace) -> None:
    """Replace the warehouse's users, friends and games by a crawl's files and the game catalog."""
    crawled = [
        f"{args.crawl_dir}/{name}" for name in ("user_summaries", "friend_lists")
    ]
    load_warehouse(
        Warehouse(spark, args.warehouse_dir, args.database),
        *crawled,
        args.catalog,
        *args.tables,
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Replace a typed warehouse table by the content of JSON Lines files."""
    warehouse = Warehouse(spark, args.warehouse_dir, args.database)
    if args.table == "games":
        load_catalog_file(warehouse, args.path)
    else:
        load_json_table(
            warehouse, args.path, args.table, _CRAWL_FILE_SCHEMAS[args.table]
        )


def _recommend(spark: SparkSession, args: Namespace) -> None:
    """Publish the global and the personal lists from a crawl's files and the game catalog."""
    inputs = RecommenderFiles.in_folder(args.input_dir)
    store = get_serving_store(spark, args.serving_dir)
    run_recommender(
        spark,
        inputs,
        args.sample_user,
        args.result_dir,
        store,
        args.global_table,
        args.personal_table,
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score the loan applications on a topic as they arrive."""
    topic = (
        KafkaTopic(args.kafka, args.topic) if args.kafka else FolderTopic(args.topic)
    )
    destination = Destination(
        Warehouse(spark, args.warehouse_dir, args.database), args.table, args.reset
    )
    messages = topic.subscribe(spark)
    interval = None if args.once else args.interval
    if args.service:
        job = stream_score_with_service(
            messages, http_service(args.service), destination, interval
        )
    else:
        template, nodes = read_inputs(
            spark, args.model_dir, "feature_template", "model_nodes"
        )
        job = stream_score_with_model(
            messages, template, nodes, destination, interval, args.buckets
        )
    job.finish()


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Send the archive's failed scoring calls again."""
    tables = CallTables.open(
        Warehouse(spark, args.warehouse_dir, args.database), args.table
    )
    replay_failed_calls(tables, http_service(args.service))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of a prediction table whose stream is stopped."""
    table = Warehouse(spark, args.warehouse_dir, args.database).table(
        args.table, PREDICTION_SCHEMA, LAYOUTS[args.layout]
    )
    table.compact(args.target_bytes)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="playledger", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Describe the jobs that can be run.")

    def command(
        action: Callable[[SparkSession, Namespace], None], in_warehouse: bool = False
    ) -> ArgumentParser:
        own = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        own.set_defaults(action=action)
        if in_warehouse:
            own.add_argument("warehouse_dir")
            own.add_argument(
                "--database",
                help="its name in the catalog; by default derived from the folder",
            )
        return own

    run = command(_run)
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument("options", nargs="*", metavar="NAME=VALUE")
    run.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new folder instead of showing it",
    )
    run.add_argument("--format", default="parquet")

    crawl = command(_crawl)
    refresh = command(_refresh)
    crawl.add_argument("output_dir")
    refresh.add_argument("catalog", help="the game catalog as JSON Lines")
    refresh.add_argument("work_dir", help="gets a numbered folder for each run")
    refresh.add_argument(
        "--resume",
        action="store_true",
        help="go on with the latest run, keeping a finished crawl",
    )
    for own in (crawl, refresh):
        own.add_argument(
            "--listing-prefix",
            required=True,
            help="a member list's address without its page number",
        )
        own.add_argument(
            "--profile-prefix",
            required=True,
            help="a profile's address without its name",
        )
        own.add_argument(
            "--api-prefix",
            required=True,
            help=f"the API's address; its key is in {API_KEY_VARIABLE}",
        )
        own.add_argument("--pages", type=int, default=LISTING_PAGES)
        own.add_argument(
            "--parallel", type=int, default=10, help="the most requests in flight"
        )

    stock = command(_stock, in_warehouse=True)
    stock.add_argument("crawl_dir")
    stock.add_argument("catalog", help="the game catalog as JSON Lines")
    stock.add_argument(
        "--tables", nargs=3, default=[], metavar=("USERS", "FRIENDS", "GAMES")
    )

    load = command(_load, in_warehouse=True)
    load.add_argument("table", choices=["games", *_CRAWL_FILE_SCHEMAS])
    load.add_argument("path")

    recommend = command(_recommend)
    recommend.add_argument(
        "input_dir", help="a crawl's output, with the catalog added as game_details"
    )
    recommend.add_argument("result_dir", help="a new folder for the personal lists")
    for own in (recommend, refresh):
        own.add_argument(
            "--serving-dir", help="where to publish if the session names no database"
        )
        own.add_argument("--global-table", default=GLOBAL_TABLE)
        own.add_argument("--personal-table", default=PERSONAL_TABLE)
        own.add_argument(
            "--sample-user", help="an account whose list from friends is logged"
        )

    score = command(_score, in_warehouse=True)
    score.add_argument(
        "topic", help="a folder of messages, or with --kafka the name of a topic"
    )
    scorer = score.add_mutually_exclusive_group(required=True)
    scorer.add_argument(
        "--model-dir", help="a data folder with the template and the model's nodes"
    )
    scorer.add_argument("--service", metavar="URL", help="a scoring service")
    score.add_argument("--kafka", metavar="SERVERS")
    score.add_argument("--table", default=Destination.table)
    score.add_argument("--interval", default=DEFAULT_INTERVAL)
    score.add_argument(
        "--buckets",
        type=int,
        default=MEMBER_BUCKETS,
        help="of the ORC table, when it is created",
    )
    score.add_argument(
        "--once", action="store_true", help="work through what is there and end"
    )
    score.add_argument(
        "--reset",
        action="store_true",
        help="empty the table and start from the first message",
    )

    replay = command(_replay, in_warehouse=True)
    replay.add_argument("service", metavar="URL", help="the scoring service")
    replay.add_argument("--table", default=SERVICE_TABLE)

    compact = command(_compact, in_warehouse=True)
    compact.add_argument("layout", choices=LAYOUTS)
    compact.add_argument("--table", default=Destination.table)
    compact.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Carry out one command."""
    args = _build_parser().parse_args(arguments)
    if args.command == "list":
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("playledger").setLevel(logging.INFO)
    args.action(build_session(), args)
