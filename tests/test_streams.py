"""Check that streaming results match batch results regardless of micro-batch boundaries or replays."""

import json
import re
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader
from pyspark.sql.streaming import DataStreamWriter
from playledger.operators.loans.training import load_return_model, predict_returns
from playledger.plans import streams
from playledger.plans.sql import equivalent_sql
from playledger.sources.inputs import read_inputs
from playledger.sources.topics import FolderTopic
from playledger.sources.warehouse import Warehouse
from playledger.streaming import recommender
from playledger.streaming.batches import Destination
from playledger.streaming.loans import stream_score_with_model
from tests import odd_rows
from tests.odd_rows import library, message, reply
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_data_folder,
    create_df,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)

TABLES = odd_rows.tables()
STREAMED_TABLES = ("api_responses", "loan_messages")


class IncrementalSource:
    """An input directory that receives the streamed tables in three increments."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder / "data"
        self.output = f"{folder}/output"
        self.data = write_inputs(
            self._folder,
            **{name: TABLES[name] for name in TABLES if name not in STREAMED_TABLES},
        )

    def run(self, job, **new_rows):
        write_inputs(self._folder, **new_rows)
        return job(self._spark, self.data, self.output)

    def run_part(self, job, part):
        return self.run(
            job, **{name: TABLES[name][part::3] for name in STREAMED_TABLES}
        )

    def run_with_a_stop(self, job):
        """Run all three increments, failing the second between write and commit so the last run replays it first."""
        original_foreach_batch = DataStreamWriter.foreachBatch

        def failing_foreach_batch(writer, process_batch):
            def process_and_fail(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                raise InterruptedError("planned stop")

            return original_foreach_batch(writer, process_and_fail)

        self.run_part(job, 0)
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="planned stop"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            self.run_part(job, 1)
        return self.run_part(job, 2)


@pytest.fixture
def feed(spark, tmp_path):
    return IncrementalSource(spark, tmp_path)


def query_expected_rows(data_dir, query_name):
    return collect_sorted_rows(run_sql(data_dir, equivalent_sql(query_name)))


def parse_message_payloads():
    """Return parsed payloads by message ID, skipping any that are not a single JSON object."""
    parsed = {}
    for message_id, _, payload, *_ in TABLES["loan_messages"]:
        try:
            parsed[message_id] = json.loads(payload or "")
        except ValueError:
            continue
    return {
        message_id: fields
        for message_id, fields in parsed.items()
        if isinstance(fields, dict)
    }


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_loan_hourly_scores,
        streams.stream_member_latest_score,
        streams.stream_now_playing,
        streams.stream_popular_games,
    ],
)
def test_streaming_aggregates_do_not_double_count_on_replay(feed, job):
    assert_matches_sql(
        feed.run_with_a_stop(job), feed.data, equivalent_sql(job.__name__)
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.loan_stream_score_model, "model_scores"),
        (streams.loan_stream_score_service, "service_scores"),
    ],
)
def test_each_message_is_stored_or_rejected_exactly_once(spark, feed, job, table):
    stored_df = feed.run_with_a_stop(job)
    assert_matches_sql(stored_df, feed.data, equivalent_sql(job.__name__))
    rejects = collect_sorted_rows(
        Warehouse(spark, feed.output).read(f"{table}_rejects")
    )
    assert stored_df.count() + len(rejects) == len(
        set(TABLES["loan_messages"])
    ) and all(row[2] for row in rejects)


def test_each_response_is_counted_as_a_visit_or_rejected(spark, feed):
    latest_df = feed.run_with_a_stop(streams.stream_crawl_ingest)
    assert_matches_sql(latest_df, feed.data, equivalent_sql("stream_crawl_ingest"))
    rejects_df = spark.read.parquet(f"{feed.output}/newest_replies/rejects")
    assert sum(
        row[-1] for row in collect_sorted_rows(latest_df)
    ) + rejects_df.count() == len(TABLES["api_responses"])


def test_resent_messages_are_deduplicated_across_restarts(feed):
    deliveries = defaultdict(set)
    for message_id, fields in parse_message_payloads().items():
        dedup_key = (
            f"id:{fields['id']}"
            if isinstance(fields.get("id") or None, str)
            else f"message:{message_id}"
        )
        deliveries[dedup_key].add(
            (message_id, fields.get("member_id"), fields.get("loan_amnt"))
        )
    for part in range(3):
        deduped_rows = collect_sorted_rows(
            feed.run_part(streams.stream_loan_drop_resends, part)
        )
    assert [row[0] for row in deduped_rows] == sorted(deliveries) and all(
        row[1:] in deliveries[row[0]] for row in deduped_rows
    )


def test_streaming_predictions_match_batch_predictions(spark, feed):
    streamed_df = feed.run_with_a_stop(streams.stream_loan_score_trained)
    batch_df = create_df(
        spark,
        "loan_applications",
        [
            fields | {"application_id": key}
            for key, fields in parse_message_payloads().items()
        ],
    )
    expected_df = predict_returns(
        batch_df, load_return_model(spark, f"{feed.output}/return_model")
    )
    assert_rows_equal(
        streamed_df,
        collect_sorted_rows(
            expected_df.select("application_id", "grade", "predicted_roi")
        ),
    )


def test_streaming_predictions_approximate_mean_roi_for_common_grades(spark):
    data_dir = get_data_folder("sf0.1")
    settled_loans_sql = "SELECT grade, roi FROM loan_applications WHERE isfinite(roi) AND applied_at < '2023-10-01 00:00:00+00'"
    training_stats = (
        run_sql(data_dir, settled_loans_sql)
        .to_pandas()
        .groupby("grade")
        .roi.agg(["mean", "size"])
    )
    predicted_means = (
        streams.stream_loan_score_trained(spark, data_dir)
        .toPandas()
        .groupby("grade")
        .predicted_roi.mean()
    )
    common_grades = training_stats[
        training_stats["size"] >= training_stats["size"].sum() / 10
    ]
    assert (
        len(common_grades) > 1
        and (predicted_means[common_grades.index] - common_grades["mean"]).abs().max()
        <= 0.012
    )


def test_poison_message_does_not_block_stream(spark, feed):
    def client(requests):
        return [
            json.dumps({"data": json.loads(payload)["int_rate"] / 100})
            for payload in requests
        ]

    job = partial(streams.loan_stream_score_service, service=lambda: client)
    feed.run(
        job, loan_messages=[message(1), message(2, int_rate="9" * 400), message(3)]
    )
    assert feed.run(job, loan_messages=[message(4)]).count() == 3
    assert_rows_equal(
        Warehouse(spark, feed.output)
        .read("service_scores_rejects")
        .select("message_id"),
        [(2,)],
    )


def test_running_stream_processes_new_messages_and_reprocesses_only_on_reset(
    spark, odd_data, tmp_path, capsys
):
    topic = FolderTopic(f"{tmp_path}/loan_messages.parquet")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    inputs = read_inputs(spark, odd_data, "feature_template", "model_nodes")
    write_inputs(tmp_path, loan_messages=[message(1)])
    job = stream_score_with_model(
        topic.subscribe(spark), *inputs, Destination(warehouse)
    )
    try:
        write_inputs(tmp_path, loan_messages=[message(2)])
        job.queries[0].processAllAvailable()
        files = job.read().inputFiles()
        write_inputs(tmp_path, loan_messages=[message(1)])
        job.queries[0].processAllAvailable()
        assert job.read().count() == 2 and sorted(job.read().inputFiles()) == sorted(
            files
        )
        assert (
            "rocksdbSstFileSize"
            in job.queries[0].lastProgress["stateOperators"][0]["customMetrics"]
        )
        job.queries[0].explain()
        assert not re.search("Python|Arrow", capsys.readouterr().out)
    finally:
        job.stop()
    reprocessed_df = stream_score_with_model(
        topic.subscribe(spark), *inputs, Destination(warehouse, reset=True), None
    ).finish()
    assert reprocessed_df.count() == 2 and not set(reprocessed_df.inputFiles()) & set(
        files
    )


def solve_factor_vector(plays, fixed_factors):
    """Return the vector that minimises the implicit ALS objective for (key, minutes) plays and ``fixed_factors``."""
    matrix = np.array(list(fixed_factors.values()))
    played_factors = np.array([fixed_factors[key] for key, _ in plays])
    weights = 0.01 * np.array([minutes for _, minutes in plays])
    normal_matrix = (
        matrix.T @ matrix
        + (played_factors.T * weights) @ played_factors
        + 0.01 * len(plays) * np.eye(matrix.shape[1])
    )
    return np.linalg.solve(normal_matrix, played_factors.T @ (1 + weights))


def compute_expected_recent_play(data_dir):
    """Return the maximum positive playtime in minutes per game from each account's latest valid ``recent`` response."""
    plays = {}
    for row in run_sql(data_dir, equivalent_sql("newest_replies")).to_pylist():
        if row["endpoint"] == "recent":
            games = filter(None, json.loads(row["body"])["response"].get("games") or ())
            playtimes = sorted(
                (game.get("playtime_forever") or 0, game["appid"])
                for game in games
                if game.get("appid")
            )
            plays[row["steamid"]] = {
                game: minutes for minutes, game in playtimes if minutes > 0
            }
    return plays


def test_fresh_user_recommendations_have_more_hits_than_popularity_baseline(
    spark, sample_data
):
    recommendations = collect_sorted_rows(
        streams.stream_recommend_fresh_users(spark, sample_data)
    )
    plays = compute_expected_recent_play(sample_data)
    player_counts = Counter(
        game
        for _, game in {
            row[:2] for row in query_expected_rows(sample_data, "training_triples")
        }
    )
    accounts = {row[0] for row in recommendations}
    baseline_hits = sum(
        game in plays[account]
        for game, _ in player_counts.most_common(10)
        for account in accounts
    )
    assert (
        len(recommendations) >= 500
        and sum(game in plays[account] for account, _, game, *_ in recommendations)
        > baseline_hits
    )


def test_incremental_game_factors_match_full_recomputation(feed):
    feed.run_with_a_stop(streams.stream_update_factors)
    libraries = {
        "newcomer": [(10, 300), (20, 50), (777, 600)],
        "pioneer": [(888, 200), (999, 100)],
    }
    new_responses = [
        reply(999, name, "recent", 999, library(name, *games))
        for name, games in libraries.items()
    ]
    factors = collect_sorted_rows(
        feed.run(streams.stream_update_factors, api_responses=new_responses)
    )
    user_factors, game_factors = (
        {row[1]: np.array(row[3]) for row in factors if row[0] == kind}
        for kind in ("user", "game")
    )
    assert user_factors["pioneer"] @ game_factors["888"] > max(
        0, user_factors["pioneer"] @ game_factors["10"]
    )

    plays, account_by_idx, idx_by_account = (
        defaultdict(list),
        dict(TABLES["user_index"]),
        {},
    )
    for user_idx, game, minutes in query_expected_rows(feed.data, "training_triples"):
        if idx_by_account.setdefault(account_by_idx[user_idx], user_idx) == user_idx:
            plays[account_by_idx[user_idx]].append((game, minutes))
    plays |= {
        account: list(playtimes.items())
        for account, playtimes in compute_expected_recent_play(feed.data).items()
    }
    assert set(user_factors) == {account for account in plays if plays[account]}
    for game in (10, 20, 777, 888, 999):
        game_plays = [
            (account, minutes)
            for account in user_factors
            for appid, minutes in plays[account]
            if appid == game
        ]
        assert np.allclose(
            game_factors[str(game)], solve_factor_vector(game_plays, user_factors)
        )


def test_single_account_batch_prunes_library_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(recommender, "ACCOUNTS_PER_BUCKET", 50)
    libraries = [
        (str(account), 1, [{"appid": 10, "playtime_forever": 1}])
        for account in range(400)
    ]
    data_dir = write_inputs(tmp_path / "data", owned_games=libraries, api_responses=[])
    scanned_paths = set()
    streams.stream_popular_games(spark, data_dir, f"{tmp_path}/output")

    def parquet_spy(
        reader, *paths, original_parquet=DataFrameReader.parquet, **options
    ):
        scanned_paths.update(path for path in paths if "/libraries/" in path)
        return original_parquet(reader, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    write_inputs(
        tmp_path / "data",
        api_responses=[reply(1, "7", "owned", 1, library("7", (10, 101)))],
    )
    assert_rows_equal(
        streams.stream_popular_games(spark, data_dir, f"{tmp_path}/output"),
        [(10, 500, 1)],
    )
    assert spark.read.parquet(*scanned_paths).count() < 80
