"""Tests that compare the domain-independent operators with brute-force reference implementations."""

import math
from collections import Counter
from itertools import combinations, combinations_with_replacement
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, repeat

from playledger.operators.cooccurrence import count_cooccurrences
from playledger.operators.ordering import assign_row_numbers, with_preceding_aggregates
from playledger.operators.similar_sets import find_similar_sets
from playledger.operators.skew import HotKeys, join_dimension, salted_join
from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

SKEWED_ROWS = [
    ("hot" if n % 3 == 0 else None if n % 7 == 0 else f"k{n % 50}", n)
    for n in range(600)
]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    left_df = create_df(spark, "key STRING, number INT", SKEWED_ROWS + SKEWED_ROWS[:30])
    right_df = create_df(
        spark,
        "key STRING, label STRING",
        [("hot", "a"), ("hot", "b"), ("k1", "c"), (None, "d"), ("z", "e")],
    )
    assert_rows_equal(
        salted_join(left_df, right_df, "key", how),
        collect_sorted_rows(left_df.join(right_df, "key", how)),
    )


@pytest.mark.parametrize(
    "value", ["id", "0"], ids=["different rows", "copies of one row"]
)
def test_hot_key_is_spread_across_salt_buckets(spark, as_if_large, value):
    df = spark.range(0, 30_000, 1, 100).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", f"{value} AS value"
    )
    hot_keys = HotKeys(df, "key")
    assert (
        hot_keys.split(df)
        .groupBy(hot_keys.join_columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 30_000 / 8
    )
    assert hot_keys.replicate(df.select("key").distinct()).count() < 20_000 * 1.05
    regular_df, hot_df = hot_keys.separate(df)
    assert (
        regular_df.filter("key = -1").isEmpty()
        and regular_df.count() + hot_df.count() == 30_000
    )


def test_dimension_is_broadcast_only_when_measured_size_is_within_threshold(spark):
    fact_df = spark.range(1000)
    dimension_df = spark.range(100).withColumn("text", repeat(lit("x"), 1000))
    assert "Broadcast" in get_physical_plan(join_dimension(fact_df, dimension_df, "id"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        assert "Broadcast" not in get_physical_plan(
            join_dimension(fact_df, dimension_df, "id")
        )


def test_row_numbers_are_consecutive_across_range_partitions(spark, as_if_large):
    values = Random(1).choices(range(300), k=1000)
    df = create_df(spark, "value INT", [(value,) for value in values])
    numbered_df, count = assign_row_numbers(df, [desc("value")], "number", start=5)
    assert count == 1000
    assert_rows_equal(
        numbered_df,
        [
            (value, number)
            for number, value in enumerate(sorted(values, reverse=True), 5)
        ],
    )
    empty_df, count = assign_row_numbers(df.filter("value < 0"), ["value"], "number")
    assert count == 0 and empty_df.isEmpty()


def test_running_aggregates_carry_across_range_partitions(spark, as_if_large):
    rows = [
        (key or "", number, None if number % 5 == 0 else number * 7 % 31)
        for key, number in SKEWED_ROWS
    ]
    expected = []
    for key, number, value in rows:
        preceding = [
            row[2]
            for row in rows
            if row[0] == key and row[1] < number and row[2] is not None
        ]
        expected.append(
            (key, number, value, sum(preceding), max(preceding, default=None))
        )
    df = create_df(spark, "key STRING, number INT, value INT", rows)
    value = col("value")
    assert_rows_equal(
        with_preceding_aggregates(
            df, "key", ["number"], {"sum": value}, {"max": value}
        ),
        expected,
    )


def test_cooccurrence_counts_across_multiple_blocks_and_bands(spark):
    rng = Random(3)
    sets = [[0, *rng.sample(range(1, 40), rng.randrange(8))] for _ in range(150)] + [
        [],
        list(range(-5, 40)),
    ]
    expected = Counter(
        pair
        for items in sets
        for pair in combinations_with_replacement(sorted(items), 2)
    )
    df = create_df(spark, "set_id INT, items ARRAY<BIGINT>", enumerate(sets))
    assert_rows_equal(
        count_cooccurrences(df, block_items=10, band_entries=50),
        [(*pair, n) for pair, n in expected.items()],
    )


def _compute_expected_top_k(queries, items, score_fn, k):
    for query, query_vector, exclude in queries:
        scores = [
            (item, score_fn(query_vector, item_vector))
            for item, item_vector in items
            if item not in (exclude or ())
        ]
        ranked = [pair for pair in scores if pair[1] is not None]
        ranked.sort(key=lambda pair: (-round(pair[1], 9), pair[0]))
        yield from ((query, rank, *pair) for rank, pair in enumerate(ranked[:k], 1))


def test_find_similar_sets_has_no_false_positives_and_high_recall(spark, both_sizes):
    rng = Random(6)
    base_sets = [set(rng.sample(range(200), 20)) for _ in range(25)]
    sets = [
        base ^ set(rng.sample(range(200), rng.randrange(7)))
        for base in base_sets
        for _ in range(5)
    ]
    sets += [base_sets[0]] * 60 + [base_sets[1] | {300 + extra} for extra in range(260)]
    expected = {
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if len(left & right) / len(left | right) >= 0.7
    }
    actual = collect_sorted_rows(
        find_similar_sets(
            create_df(
                spark, "set_id INT, items ARRAY<BIGINT>", enumerate(map(sorted, sets))
            ),
            0.7,
        )
    )
    false_negatives = expected - set(actual)
    assert len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(false_negatives) <= 0.02 * len(expected) and all(
        pair[3] < 1 for pair in false_negatives
    )
