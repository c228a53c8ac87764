"""Test the random projection forest against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from playledger.llm import jobs, projection_forest
from playledger.llm.frames import map_sorted
from playledger.llm.projection_forest import ForestParams, find_near_duplicate_vectors
from playledger.llm.statements import COSINE_COMPONENTS_SQL
from tests.llm.corpora import (
    get_component_min_keys,
    query_expected_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows


def create_embeddings_df(spark, rows):
    return add_conflicting_columns(
        create_df(spark, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT", rows)
    )


def compute_expected_clusters(matrix, labels):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(matrix), dtype=bool)
    )
    cluster_ids = get_component_min_keys(
        range(len(matrix)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (key, int(adjacency[key].sum()), cluster_id, key == cluster_id)
        for key, cluster_id in enumerate(cluster_ids)
    ]


def test_embedding_near_dedup_matches_sql(spark, sample_data):
    assert_rows_equal(
        jobs.embedding_near_dedup(spark, sample_data),
        query_expected_rows(sample_data, COSINE_COMPONENTS_SQL),
    )


def test_clusters_dense_groups_chains_and_duplicates_with_small_leaves_and_tiles(spark):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(500, 24))
    dense = scattered[0] + rng.normal(scale=0.13, size=(400, 24))
    chain = scattered[1] + np.cumsum(rng.normal(scale=0.15, size=(60, 24)), axis=0)
    matrix = np.vstack(
        [
            scattered,
            dense,
            chain,
            scattered[:200] + rng.normal(scale=0.2, size=(200, 24)),
            dense[:30],
        ]
    )
    labels = (rng.random(len(matrix)) < 0.1).astype(int)
    rows = zip(range(len(matrix)), matrix.tolist(), labels.tolist())
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, rows),
        shape=ForestParams(leaf_size=16, tile_size=64),
    )
    assert_rows_equal(result_df, compute_expected_clusters(matrix, labels))


def test_tight_clusters_are_counted_without_pairwise_comparison(spark, monkeypatch):
    rng, row_counts = np.random.default_rng(2), []
    centre = rng.normal(size=24)
    tight, loose = (
        centre + rng.normal(scale=scale, size=(count, 24))
        for scale, count in [(0.02, 1_500), (0.2, 12)]
    )
    matrix = np.vstack([tight, loose, tight[:40], -tight[:100]])

    def map_sorted_spy(df, *args):
        row_counts.append(df.count())
        return map_sorted(df, *args)

    monkeypatch.setattr(projection_forest, "map_sorted", map_sorted_spy)
    embeddings_df = create_embeddings_df(
        spark, [(key, vector, 0) for key, vector in enumerate(matrix.tolist())]
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df, shape=ForestParams(trees=4, leaf_size=16, tile_size=16)
    )
    assert_rows_equal(
        result_df, compute_expected_clusters(matrix, np.zeros(len(matrix)))
    )
    all_pairs_row_count = 4 * len(matrix) ** 2 / 16
    assert row_counts[0] < all_pairs_row_count / 20


def test_spill_improves_single_tree_recall(spark):
    rng = np.random.default_rng(1)
    matrix = np.repeat(rng.normal(size=(500, 64)), 2, axis=0) + rng.normal(
        scale=0.12, size=(1_000, 64)
    )
    embeddings_df = create_embeddings_df(
        spark, [(key, vector, None) for key, vector in enumerate(matrix.tolist())]
    )
    expected_matches = sum(
        row[1] for row in compute_expected_clusters(matrix, np.zeros(1_000))
    )
    recall = [
        sum(
            row[1]
            for row in collect_sorted_rows(
                find_near_duplicate_vectors(
                    embeddings_df, shape=ForestParams(1, 32, spill), within=None
                )
            )
        )
        / expected_matches
        for spill in (0, 0.35)
    ]
    assert recall[0] + 0.1 < recall[1] <= 1 and recall[1] > 0.85


def test_handles_edge_case_rows(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(key, vector, 1) for key, vector in enumerate(2 * invalid_vectors)] + [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
    ]
    expected = [(key, 0, key, True) for key, _, _ in rows]
    rows += [
        (31, [1.0, 2.0], 1),
        (31, [1.0, 2.0], 1),
        (32, [1e200, 2e200], 1),
        (None, [1e-200, 2e-200], 1),
    ]
    expected += [
        (31, 3, 31, True),
        (31, 3, 31, True),
        (32, 3, 31, False),
        (None, 3, 31, False),
    ]
    rows += [
        (40, [1.0, 2.0], 2),
        (41, [1.0, 2.0, 0.0], 1),
        (42, [-1.0, -2.0], 1),
        (None, [5.0, -1.0], 1),
    ]
    expected += [
        (40, 0, 40, True),
        (41, 0, 41, True),
        (42, 0, 42, True),
        (None, 0, None, True),
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(
            create_embeddings_df(spark, rows), shape=ForestParams(leaf_size=2)
        ),
        expected,
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(create_embeddings_df(spark, [])).isEmpty()


def test_rejects_threshold_above_one(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_vectors(create_embeddings_df(spark, []), threshold=1.5)
