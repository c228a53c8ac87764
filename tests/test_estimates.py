"""Tests that compare the approximate jobs with exact results computed from the same tables."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest

from playledger.operators.loans.quality import MAIN_INPUTS
from playledger.plans import recommend, social
from playledger.plans.sql import equivalent_sql
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


def records(data_dir, query_name):
    return run_sql(data_dir, equivalent_sql(query_name)).to_pylist()


def assert_quantiles(values, count, estimates, probabilities, relative_error):
    values = sorted(values)
    assert count == len(values) and list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        rank_tolerance = relative_error * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - rank_tolerance
            <= probability * count
            <= max_rank + rank_tolerance
        )


def test_playtime_quantiles(spark, data):
    minutes_by_game = defaultdict(list)
    for play in records(data, "played"):
        minutes_by_game[play["appid"]].append(play["minutes"])
    result = collect_sorted_rows(recommend.approx_playtime_quantiles(spark, data))
    assert [row[0] for row in result] == sorted(minutes_by_game)
    for appid, player_count, *estimates in result:
        assert_quantiles(
            minutes_by_game[appid], player_count, estimates, (0.5, 0.9, 0.99), 0.002
        )


def test_game_audience(spark, data):
    followers = defaultdict(set)
    players = defaultdict(set)
    audience = defaultdict(set)
    for edge in records(data, "friendships"):
        followers[edge["friend_id"]].add(edge["steamid"])
    for play in records(data, "played"):
        players[play["appid"]].add(play["steamid"])
        audience[play["appid"]] |= followers[play["steamid"]]
    expected = [
        (game, len(players[game]), pytest.approx(len(audience[game]), rel=0.05))
        for game in sorted(players)
    ]
    assert collect_sorted_rows(social.approx_game_audience(spark, data)) == expected


def test_similar_players(spark, data):
    owned = defaultdict(set)
    for play in records(data, "plays"):
        owned[play["steamid"]].add(play["appid"])
    expected = set()
    for left, right in combinations(
        sorted(account for account in owned if len(owned[account]) >= 10), 2
    ):
        shared_count = len(owned[left] & owned[right])
        if (
            jaccard := shared_count
            / (len(owned[left]) + len(owned[right]) - shared_count)
        ) >= 0.7:
            expected.add((left, right, shared_count, jaccard))
    actual = collect_sorted_rows(recommend.approx_similar_players(spark, data))
    assert set(actual) <= expected and len(set(actual)) == len(actual) >= 0.95 * len(
        expected
    )
