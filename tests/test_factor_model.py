"""Tests for the factor-model recommenders: rankings checked with NumPy on the saved factors, and holdout accuracy."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from playledger.operators.games.evaluation import Holdout
from playledger.plans import model as jobs
from playledger.plans.sql import equivalent_sql
from playledger.sources.jsonl import read_jsonl
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_sorted_rows,
    run_sql,
    settings,
)

INTERACTIONS_SCHEMA = "user_idx BIGINT, game_id BIGINT, playtime BIGINT"


def query_expected_rows(data, query_name):
    return collect_sorted_rows(run_sql(data, equivalent_sql(query_name)))


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, value, *_ in pairs:
        groups[key].add(value)
    return groups


class TrainedModel:
    """Fit and save a model for a data directory, and expose its factors and training data as local Python objects."""

    def __init__(self, spark, data, folder):
        self.data, self.folder = data, folder
        self.rows = collect_sorted_rows(jobs.model_fit_factors(spark, data, folder))
        self.users = {
            key: np.array(factors)
            for kind, key, _, factors in self.rows
            if kind == "user"
        }
        self.games = {
            key: np.array(factors)
            for kind, key, _, factors in self.rows
            if kind == "game"
        }
        self.triples = query_expected_rows(data, "training_triples")
        self.accounts = dict(collect_sorted_rows(run_sql(data, "FROM user_index")))
        self._ids, self._matrix = np.array(list(self.games)), np.array(
            list(self.games.values())
        )

    def best(self, user, excluded_games=()):
        """Return the user's top 10 games as (rank, game, score), skipping ``excluded_games``."""
        scores = np.where(
            np.isin(self._ids, list(excluded_games)),
            -np.inf,
            (self._matrix * self.users[user]).sum(axis=1),
        )
        top_indices = [
            idx
            for idx in np.lexsort((self._ids, -scores))[:10]
            if np.isfinite(scores[idx])
        ]
        return [
            (rank, int(self._ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_indices, 1)
        ]


@pytest.fixture(scope="module")
def sample(spark, sample_data, tmp_path_factory):
    return TrainedModel(spark, sample_data, str(tmp_path_factory.mktemp("model")))


@pytest.fixture(scope="module")
def odd(spark, odd_data, tmp_path_factory):
    return TrainedModel(spark, odd_data, str(tmp_path_factory.mktemp("model")))


def test_every_user_and_game_gets_finite_factors(odd):
    counts = Counter(
        key for user, game, _ in odd.triples for key in (("user", user), ("game", game))
    )
    assert [row[:3] for row in odd.rows] == sorted(
        (*key, count) for key, count in counts.items()
    )
    assert np.isfinite([row[3] for row in odd.rows]).sum() == 10 * len(counts)


def test_observed_pairs_score_above_average(sample):
    observed_mean = np.mean(
        [
            sample.users[user] @ sample.games[game]
            for user, game in {row[:2] for row in sample.triples}
        ]
    )
    assert (
        observed_mean
        > np.mean(list(sample.users.values()), axis=0)
        @ np.mean(list(sample.games.values()), axis=0)
        + 0.1
    )


def test_recommends_top_games_for_all_users(spark, odd, tmp_path):
    expected = [(user, *rec) for user in odd.users for rec in odd.best(user)]
    assert_rows_equal(
        jobs.model_recommend_all_users(spark, odd.data, str(tmp_path)), expected
    )
    written_df = read_jsonl(spark, f"{tmp_path}/ranked_games").select(
        "user_idx", "rank", "game_id"
    )
    assert_rows_equal(written_df, [row[:3] for row in expected])


def test_model_recalls_twice_as_many_training_games_as_popularity_baseline(sample):
    user_games = group_by_key(sample.triples)
    popular_games = {
        game
        for game, _ in Counter(
            game for games in user_games.values() for game in games
        ).most_common(10)
    }
    model_hits = sum(
        len(games & {rec[1] for rec in sample.best(user)})
        for user, games in user_games.items()
    )
    assert model_hits >= 2 * sum(
        len(games & popular_games) for games in user_games.values()
    )


def test_chosen_users_are_served_from_saved_model(spark, odd, as_if_large, monkeypatch):
    monkeypatch.delattr(jobs, "fit_factors")
    requested_accounts = set(
        run_sql(odd.data, "FROM api_responses")["steamid"].to_pylist()
    )
    chosen_users = [
        user for user in odd.users if odd.accounts[user] in requested_accounts
    ]
    expected = [
        (user, rank, odd.accounts[user], *rec)
        for user in chosen_users
        for rank, *rec in odd.best(user)
    ]
    assert_rows_equal(
        jobs.model_recommend_chosen_users(spark, odd.data, odd.folder), expected
    )


def test_hybrid_recommendations_use_reciprocal_rank_fusion(spark, odd):
    ranks = defaultdict(lambda: defaultdict(lambda: [None, None]))
    owned = group_by_key(query_expected_rows(odd.data, "plays"))
    for account, rank, game, _ in query_expected_rows(
        odd.data, "recommend_content_based"
    ):
        ranks[account][game][0] = rank
    for account, user_indices in group_by_key(
        (odd.accounts[user], user) for user in odd.users
    ).items():
        for rank, game, _ in odd.best(min(user_indices), owned[account]):
            ranks[account][game][1] = rank
    expected = []
    for account, games in ranks.items():
        scored = [
            (game, sum(1 / rank for rank in rank_pair if rank), *rank_pair)
            for game, rank_pair in games.items()
        ]
        scored.sort(key=lambda row: (-round(row[1], 9), row[0]))
        expected += [(account, rank, *row) for rank, row in enumerate(scored[:10], 1)]
    assert_rows_equal(jobs.recommend_hybrid(spark, odd.data), expected)


def test_nearest_games_are_exact_and_tend_to_share_a_genre(spark, sample):
    players = group_by_key((game, user) for user, game, _ in sample.triples)
    unit_vectors = {
        game: vector / np.linalg.norm(vector)
        for game, vector in sample.games.items()
        if len(players[game]) >= 5
    }
    genres_sql = f"SELECT appid, unnest(doc ->> '$.genres[*].description') FROM ({equivalent_sql('catalog')})"
    genres = group_by_key(collect_sorted_rows(run_sql(sample.data, genres_sql)))
    expected = []
    for game, query_vector in unit_vectors.items():
        nearest = sorted(
            (-float(query_vector @ vector), other)
            for other, vector in unit_vectors.items()
            if other != game
        )[:10]
        for rank, (neg_similarity, other) in enumerate(nearest, 1):
            expected.append(
                (
                    game,
                    rank,
                    other,
                    -neg_similarity,
                    bool(genres[game] & genres[other] - {None}),
                )
            )
    assert_rows_equal(jobs.similar_games_by_factors(spark, sample.data), expected)
    baseline_rate = np.mean(
        [
            bool(genres[left] & genres[right])
            for left, right in combinations(unit_vectors, 2)
        ]
    )
    assert np.mean([row[4] for row in expected]) >= 1.5 * baseline_rate


def test_holdout_games_are_excluded_from_training_and_popularity_ranks_are_exact(
    spark, odd, as_if_large
):
    user_games = group_by_key(odd.triples)
    minutes = Counter()
    for user, _, playtime in odd.triples:
        minutes[user] += playtime
    held_out = {
        user: sorted(games)[minutes[user] % len(games)]
        for user, games in user_games.items()
        if len(games) >= 3
    }
    training_triples = [
        triple for triple in odd.triples if held_out.get(triple[0]) != triple[1]
    ]
    assert_rows_equal(
        Holdout.of(create_df(spark, INTERACTIONS_SCHEMA, odd.triples)).training,
        training_triples,
    )

    players = group_by_key((game, user) for user, game, _ in training_triples)
    expected = []
    for user, game in held_out.items():
        ranked = sorted(
            (item for item in players if user not in players[item]),
            key=lambda item: (-len(players[item]), item),
        )
        expected.append(
            (user, game, ranked.index(game) + 1 if game in ranked[:10] else None)
        )
    assert_rows_equal(
        jobs.model_holdout_evaluation(spark, odd.data).drop("model_rank"), expected
    )


def test_model_outperforms_popularity_baseline_on_holdout(spark, sample_data):
    eval_pdf = jobs.model_holdout_evaluation(spark, sample_data).toPandas()
    assert eval_pdf.model_rank.count() > eval_pdf.popular_rank.count()

    trials = collect_sorted_rows(jobs.model_tune_settings(spark, sample_data))
    assert [row[:3] for row in trials] == [
        (rank, alpha, len(eval_pdf)) for rank in (5, 10, 20) for alpha in (0.01, 1)
    ]
    assert trials[2][3:5] == (
        eval_pdf.model_rank.count(),
        eval_pdf.model_rank.count() / len(eval_pdf),
    )
    assert [row for row in trials if row[5]] == [max(trials, key=lambda row: row[3])]


def generate_synthetic_interactions(first_user_id):
    rng = Random(1)
    return [
        (first_user_id + user, 100 * (user % 2) + game, rng.randrange(50, 500))
        for user in range(40)
        for game in [0, 0, *rng.sample(range(1, 8), 4)]
    ]


@pytest.mark.parametrize("folder", ["sample_data", "odd_data"])
def test_segments_explain_genre_profile_variance(spark, request, folder):
    data = request.getfixturevalue(folder)
    genres = group_by_key(
        (game, genre) for game, _, genre in query_expected_rows(data, "game_genres")
    )
    genre_names = sorted(set().union(*genres.values()))
    genre_minutes = defaultdict(list)
    for account, game, minutes in query_expected_rows(data, "played"):
        if genres[game]:
            genre_minutes[account].append(
                [
                    minutes / len(genres[game]) * (name in genres[game])
                    for name in genre_names
                ]
            )

    result = collect_sorted_rows(jobs.player_segments(spark, data))
    assert [row[:2] for row in result] == [
        (account, len(genre_minutes[account])) for account in sorted(genre_minutes)
    ]
    profiles = np.array(
        [
            np.sum(genre_minutes[row[0]], axis=0) / np.sum(genre_minutes[row[0]])
            for row in result
        ]
    )
    segments = np.array([row[2] for row in result])
    within_variance = sum(
        profiles[segments == label].var(axis=0).sum() * np.mean(segments == label)
        for label in set(segments)
    )
    assert (
        set(segments) <= set(range(10))
        and within_variance <= 0.6 * profiles.var(axis=0).sum()
    )
