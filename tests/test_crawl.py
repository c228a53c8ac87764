"""Tests for the crawl and its output files. The site, pages and API key are synthetic; no network access is needed."""

import http.client
from email import message_from_string
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from playledger.operators.crawl.requests import Site
from playledger.operators.crawl.user_index import index_users, union_shards
from playledger.plans import crawl
from playledger.plans.sql import equivalent_sql
from playledger.sources.inputs import read_input
from playledger.sources.jsonl import read_jsonl
from playledger.sources.remote import (
    Transport,
    call_service,
    fetch_documents,
    http_service,
    http_transport,
    sequential_client,
)
from tests.odd_rows import PROFILE_URL_PREFIX, member_block
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    make_failing_connector,
    collect_sorted_rows,
    settings,
)


def test_live_crawl_writes_five_files_and_tolerates_failed_requests(spark, tmp_path):
    site = Site()
    documents = {
        f"{site.listing}1": member_block("bo")
        + member_block("ann")
        + member_block("gone"),
        f"{site.listing}3": member_block("bo", "in-game"),
        f"{PROFILE_URL_PREFIX}ann": '"steamid":"11"',
        f"{PROFILE_URL_PREFIX}bo": '"steamid":"22"',
        f"{site.api}summary?steamids=11": '{"response": {"players": [{"steamid": "11", "personaname": "Ann"}]}}',
        f"{site.api}owned?steamid=11": '{"response": {"game_count": 1, "games": [{"appid": 5}]}}',
        f"{site.api}friends?steamid=11": '{"friendslist": {"friends": []}}',
        f"{site.api}recent?steamid=11": '{"response": {"total_count": 0}}',
        f"{site.api}owned?steamid=22": '{"response": {}}',
    }
    transport = Transport(lambda: lambda request: (200, documents[request["url"]]))
    source = crawl.CrawlSource.live(
        spark, site, transport, transport, listing_pages=3, max_parallel=2
    )
    crawl.run_crawl(source, str(tmp_path))
    outputs = crawl.run_crawl(source, str(tmp_path))

    assert_rows_equal(outputs["user_index"], [(0, "22"), (1, "11")])
    assert_rows_equal(
        outputs["user_summaries"].select("steamid", "personaname"),
        [("11", "Ann"), ("22", None)],
    )
    assert_rows_equal(
        outputs["owned_games"], [("11", 1, [{"appid": 5, "playtime_forever": None}])]
    )
    assert_rows_equal(outputs["friend_lists"], [("11", [])])
    assert_rows_equal(outputs["recent_games"], [("11", 0, [])])
    reasons = dict(collect_sorted_rows(outputs["rejects"].select("endpoint", "reason")))
    assert (
        reasons.pop("owned") == "no game_count"
        and [reason[:8] for reason in reasons.values()] == ["KeyError"] * 3
    )


def test_fetch_respects_max_parallel(spark):
    transport = Transport(
        lambda: lambda request: (200, str(TaskContext.get().partitionId()))
    )
    responses = collect_sorted_rows(
        fetch_documents(spark.range(100), transport, max_parallel=3)
    )
    assert [row[0] for row in responses] == list(range(100)) and {
        row[2] for row in responses
    } == {"0", "1", "2"}


def test_invalid_response_fails_only_its_own_request(spark):
    responses = [
        (200, "x" * 2**24),
        (200, "\ud800"),
        (200, b"bytes"),
        ("OK", ""),
        None,
        (2**40, ""),
        (404, None),
    ]
    transport = Transport(lambda: lambda request: responses[request["id"]])
    fetched_df = fetch_documents(spark.range(len(responses)), transport, max_parallel=1)
    expected = [
        (0, 200, 2**24, False),
        *[(i, None, None, True) for i in range(1, 6)],
        (6, 404, None, False),
    ]
    assert_rows_equal(
        fetched_df.selectExpr("id", "http_status", "length(body)", "error IS NOT NULL"),
        expected,
    )


def test_responses_stay_aligned_with_requests_across_batches(spark):
    transport = Transport(
        lambda: lambda request: (
            request["id"],
            "x" * 2**24 if request["id"] == 700 else "",
        )
    )
    fetched_df = fetch_documents(spark.range(1234), transport, max_parallel=1)
    assert_rows_equal(
        fetched_df.select("id", "http_status"), [(i, i) for i in range(1234)]
    )


def test_failed_requests_are_not_retained_in_memory(spark):
    fetched_df = fetch_documents(
        spark.range(100), Transport(make_failing_connector()), max_parallel=1
    )
    assert_rows_equal(
        fetched_df,
        [(i, None, None, "ConnectionError: 0 in memory") for i in range(100)],
    )


def test_failed_calls_are_not_retained_in_memory_across_batches(spark):
    requests_df = spark.range(100, numPartitions=1).selectExpr("id", "'{}' AS request")
    connect = make_failing_connector()
    expected = [
        (i, "{}", None, f"ConnectionError: {i % 5} in memory") for i in range(100)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert_rows_equal(
            call_service(requests_df, lambda: sequential_client(connect())), expected
        )


@pytest.fixture
def connections(monkeypatch):
    """Record the fake HTTPS connections a test opens. They redirect ``/old`` and return HTTP 429 for all other paths."""
    opened = []

    class FakeConnection:
        def __init__(self, host, timeout):
            self.host, self.sent, self.stale = host, [], False
            opened.append(self)

        def request(self, method, target, body, headers):
            if self.stale:
                raise http.client.RemoteDisconnected()
            self.sent.append((method, target, body))

        def getresponse(self):
            status = 302 if self.sent[-1][1] == "/old" else 429
            return SimpleNamespace(
                status=status,
                headers=message_from_string("Location: /new"),
                read="später".encode,
            )

        def close(self):
            self.stale = True

    monkeypatch.setattr(http.client, "HTTPSConnection", FakeConnection)
    return opened


def test_http_transport_appends_query_params_and_returns_error_responses(connections):
    fetch = http_transport({"key": "made up"}).connect()
    assert fetch({"url": "https://api.example/owned?steamid=1"}) == (429, "später")
    assert (connections[0].host, connections[0].sent) == (
        "api.example",
        [("GET", "/owned?steamid=1&key=made+up", None)],
    )
    with pytest.raises(ValueError):
        fetch({"url": "file:///etc/hostname"})


def test_connection_is_reused_across_redirects_and_replaced_after_disconnect(
    connections,
):
    fetch = http_transport().connect()
    fetch({"url": "https://api.example/old"})
    connections[0].close()
    assert fetch({"url": "https://api.example"})[0] == 429
    assert [[target for _, target, _ in conn.sent] for conn in connections] == [
        ["/old", "/new"],
        ["/"],
    ]


def test_http_service_reuses_connection_and_reports_each_failed_call(connections):
    results = http_service("https://scorer.example/")()(["{}", '{"term": 36}'])
    assert [str(result) for result in results] == ["HTTP status 429"] * 2
    assert [conn.sent for conn in connections] == [
        [("POST", "/", b"{}"), ("POST", "/", b'{"term": 36}')]
    ]


@pytest.mark.parametrize(
    ("job", "endpoint", "name"),
    [
        (crawl.crawl_owned_games, "owned", "owned_games"),
        (crawl.crawl_friend_lists, "friends", "friend_lists"),
        (crawl.crawl_recent_games, "recent", "recent_games"),
    ],
)
def test_every_response_is_either_written_or_rejected(
    spark, odd_data, tmp_path, job, endpoint, name
):
    job(spark, odd_data, str(tmp_path))
    written_df = read_jsonl(spark, f"{tmp_path}/{name}").select("fetch_id")
    rejected_df = (
        read_jsonl(spark, f"{tmp_path}/{name}_rejects")
        .filter("reason != ''")
        .select("fetch_id")
    )
    responses_df = read_input(spark, odd_data, "api_responses").filter(
        f"endpoint = '{endpoint}'"
    )
    assert_rows_equal(
        written_df.union(rejected_df),
        collect_sorted_rows(responses_df.select("fetch_id")),
    )


def test_exported_tables_round_trip_without_data_loss(spark, odd_data, tmp_path):
    totals_df = crawl.crawl_files_round_trip(
        spark, odd_data, str(tmp_path), infer_schema=True
    )
    assert_matches_sql(totals_df, odd_data, equivalent_sql("crawl_files_round_trip"))
    for name in ("owned_games", "friend_lists", "recent_games"):
        source_df = read_input(spark, odd_data, name)
        assert_rows_equal(
            read_jsonl(spark, f"{tmp_path}/{name}", source_df.schema),
            collect_sorted_rows(source_df),
        )
    with pytest.raises(AnalysisException, match="already exists"):
        crawl.crawl_files_round_trip(spark, odd_data, str(tmp_path), replace=False)


def test_users_are_indexed_in_shard_order(spark):
    shards = [
        create_df(spark, "pos INT, user_id STRING", enumerate(ids))
        for ids in ("cb", "ba")
    ]
    merged_df = union_shards(*shards)
    order_by = ["shard", "pos"]
    assert_rows_equal(
        index_users(merged_df, order_by), [(0, "c", 1), (1, "b", 2), (2, "a", 1)]
    )
    assert_rows_equal(
        index_users(merged_df, order_by, distinct=False).select("user_idx", "user_id"),
        enumerate("cbba"),
    )
