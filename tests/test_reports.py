"""Test reports on small synthetic datasets against manually calculated results."""

import math
from datetime import date

import pytest

from playledger.operators.json_fields import infer_fields
from playledger.operators.loans.portfolio import portfolio_summary
from playledger.plans import crawl, loans, recommend
from tests.odd_rows import (
    APPLICATION,
    PROFILE_URL_PREFIX,
    friend_list,
    library,
    member_block,
    message,
    reply,
)
from tests.support import assert_rows_equal, timestamp_at_hour, create_df, write_inputs

FIRST_DAY = date(2024, 1, 1)
SECOND_DAY = date(2024, 1, 2)
SCORED_LOANS_SCHEMA = (
    "applied_at TIMESTAMP, grade STRING, member_id INT, funded_amnt INT, score DOUBLE"
)


def application(application_id, hours, **overrides):
    return (
        APPLICATION
        | {
            "application_id": application_id,
            "applied_at": None if hours is None else timestamp_at_hour(hours),
        }
        | overrides
    )


def test_profile_history(spark, tmp_path):
    visits = [(0, "Ann"), (5, "Ann"), (3, "ann"), (2, "Ann")]
    responses = [
        reply(fetch_id, "1", "summary", hours, {"players": [{"personaname": name}]})
        for fetch_id, (hours, name) in enumerate(visits)
    ]
    data_dir = write_inputs(
        tmp_path,
        api_responses=[*responses, reply(9, "1", "summary", 1, {"players": []})],
    )
    expected = [
        (1, "Ann", None, timestamp_at_hour(0), timestamp_at_hour(3), 2),
        (2, "ann", None, timestamp_at_hour(3), timestamp_at_hour(5), 1),
        (3, "Ann", None, timestamp_at_hour(5), None, 1),
    ]
    assert_rows_equal(
        crawl.profile_history(spark, data_dir),
        [("1", *version) for version in expected],
    )


def test_crawl_health_report(spark, tmp_path):
    responses = [
        (1, "a", "owned", timestamp_at_hour(25), 200, "{}"),
        (2, "a", "owned", timestamp_at_hour(24), None, None),
        (3, "a", "recent", timestamp_at_hour(23), 500, "{}"),
        (4, "b", "recent", timestamp_at_hour(1), 200, "[]"),
    ]
    expected = [
        (SECOND_DAY, "owned", 2, 1, 1, 0, 0, 1, 0),
        (FIRST_DAY, "recent", 2, 2, 0, 1, 1, 0, 1),
    ]
    assert_rows_equal(
        crawl.crawl_health_report(
            spark, write_inputs(tmp_path, api_responses=responses)
        ),
        expected,
    )


def test_crawl_discovery_report(spark, tmp_path):
    listings = [(1, 0, ["ann", "gone"]), (2, 1, ["ann", "bo", "bo"]), (3, 1, [])]
    pages = [
        (page, shard, page, "", timestamp_at_hour(0), "".join(map(member_block, names)))
        for page, shard, names in listings
    ]
    profiles = [
        (key, PROFILE_URL_PREFIX + name, timestamp_at_hour(0), f'"steamid":"{key}"')
        for key, name in enumerate(["ann", "bo"])
    ]
    data_dir = write_inputs(tmp_path, member_pages=pages, profile_pages=profiles)
    assert_rows_equal(
        crawl.crawl_discovery_report(spark, data_dir),
        [(0, 1, 2, 1, 1, 1), (1, 2, 3, 3, 2, 1)],
    )


def test_game_ownership_changes(spark, tmp_path):
    responses = [
        reply(1, "a", "owned", 0, library("a", (1, 25), (3, 4))),
        reply(2, "new", "owned", 0, library("new", (1, 9))),
    ]
    data_dir = write_inputs(
        tmp_path,
        owned_games=[library("a", (1, 10), (2, 5)), library("b", (1, 1))],
        api_responses=responses,
    )
    assert_rows_equal(
        recommend.game_ownership_changes(spark, data_dir),
        [(1, 0, 0, 1, 15), (2, 0, 1, 0, 0), (3, 1, 0, 0, 4)],
    )


def test_recommend_list_exposure(spark, tmp_path):
    owned = [library("a", (1, 10), (2, 5)), library("b", (1, 1), (3, 7))]
    data_dir = write_inputs(
        tmp_path,
        owned_games=owned,
        friend_lists=[friend_list("b", "a"), friend_list("c", "a")],
    )
    assert_rows_equal(
        recommend.recommend_list_exposure(spark, data_dir),
        [(1, 2, 1, 1, 0.5), (2, 1, 2, 1, 2.0), (3, 1, 0, 0, 0.0)],
    )


def test_loan_member_history(spark, tmp_path):
    applications = [
        application(1, 720),
        application(2, 0),
        application(3, 721, funded_amnt="100"),
        application(4, None),
    ]
    data_dir = write_inputs(
        tmp_path, loan_applications=[*applications, application(5, 1, int_rate="high")]
    )
    expected = [
        (2, 101, 0, 0, 0, False),
        (1, 101, 1, 8_500, 1, True),
        (3, 101, 2, 17_000, 1, False),
    ]
    assert_rows_equal(loans.loan_member_history(spark, data_dir), expected)


def test_loan_feed_drift(spark, tmp_path):
    # Ten loans fall in the first bin and ten messages in the last, so both bins have proportions of 11/20 vs. 1/20.
    applications = [application(key, 0) for key in range(10)]
    messages = [message(key, loan_amnt="9001") for key in range(10)]
    data_dir = write_inputs(
        tmp_path, loan_applications=applications, loan_messages=messages + messages[:3]
    )
    expected_psi = dict.fromkeys(
        ["annual_inc", "bc_open_to_buy", "bc_util", "int_rate"], 0.0
    ) | {"loan_amnt": math.log(11)}
    assert_rows_equal(
        loans.loan_feed_drift(spark, data_dir),
        [(FIRST_DAY, field, 10, psi) for field, psi in expected_psi.items()],
    )


def test_loan_portfolio_summary(spark):
    scored_df = create_df(
        spark,
        SCORED_LOANS_SCHEMA,
        [
            (timestamp_at_hour(0), "A", 1, 100, 0.1),
            (timestamp_at_hour(-1), "A", 1, 300, 0.2),
            (None, "a", 2, 0, 0.5),
        ],
    )
    january = (1, 1, 100, 10.0, 0.1)
    december = (1, 1, 300, 60.0, 0.2)
    unknown = (1, 1, 0, 0.0, None)
    expected = [("2024-01", grade, *january) for grade in ("A", "all")]
    expected += [("2023-12", grade, *december) for grade in ("A", "all")]
    expected += [
        ("unknown", "unknown", *unknown),
        ("unknown", "all", *unknown),
        ("all", "unknown", *unknown),
    ]
    expected += [
        ("all", "A", 2, 1, 400, 70.0, 0.175),
        ("all", "all", 3, 2, 400, 70.0, 0.175),
    ]
    assert_rows_equal(portfolio_summary(scored_df), expected)
    assert_rows_equal(
        portfolio_summary(create_df(spark, SCORED_LOANS_SCHEMA, [])),
        [("all", "all", 0, 0, 0, 0.0, None)],
    )


def test_infer_fields_handles_nested_json(spark):
    mixed_json = ' {"a": [1, "2", "{}", null, {"B": true}], "a[]": -1e400, "s\\"": [], "k:": 1, "k:": false}'
    nested_json = '{"d":' * 14 + "0" + "}" * 14
    documents = [
        mixed_json,
        nested_json,
        nested_json,
        '{"a": [3, 4]}',
        "{}",
        "[1]",
        '{"a": 1} x',
        None,
    ]
    expected = [
        ("a", "list", 2, 2),
        ("a[]", "number", 4, 2),
        ("a[]", "string", 2, 1),
        ("a[]", "null", 1, 1),
    ]
    expected += [
        ("a[]", "object", 1, 1),
        ("a[].B", "boolean", 1, 1),
        ('s"', "list", 1, 1),
    ]
    expected += [("k:", "number", 1, 1), ("k:", "boolean", 1, 1)]
    expected += [
        (".".join("d" * depth), "object" if depth < 14 else "number", 2, 2)
        for depth in range(1, 15)
    ]
    fields_df = infer_fields(
        create_df(
            spark, "source STRING, text STRING", [(None, text) for text in documents]
        )
    )
    assert_rows_equal(fields_df, [(None, *row) for row in expected])


def test_infer_fields_raises_when_max_depth_is_exceeded(spark):
    documents_df = create_df(
        spark,
        "source STRING, text STRING",
        [("a", '{"d":' * 20_000 + "0" + "}" * 20_000)],
    )
    with pytest.raises(Exception, match="nested more than"):
        infer_fields(documents_df)
