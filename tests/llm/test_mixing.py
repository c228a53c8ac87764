"""Tests for source mixing: targets against hand-computed values, and systematic sampling guarantees."""

import math
import re
from collections import Counter
from random import Random

import pytest

from playledger.llm import jobs
from playledger.llm.mixing import (
    fixed_weights,
    mix_sources,
    plan_mix,
    repeating_weights,
)
from tests.llm.corpora import (
    make_edge_case_documents,
    read_table_rows,
    add_conflicting_columns,
    split_words,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows


def create_documents_with_source(spark, rows):
    return add_conflicting_columns(
        create_df(spark, "doc_id BIGINT, text STRING, source STRING", rows)
    )


def assert_systematic_sampling(plan):
    for _, group in plan.toPandas().groupby("source", dropna=False):
        (target,), (source_size,), non_empty = (
            set(group.target),
            set(group.source_size),
            group[group["size"] > 0],
        )
        rate = target / max(source_size, 1)
        assert source_size == group["size"].sum() and set(non_empty.copies) <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(group.copies.sum() - rate * len(non_empty)) < 1
        assert abs((group.copies * group["size"]).sum() - target) <= group["size"].max()


def test_redistributes_excess_from_capped_sources(spark):
    # Of 1,500 words, the first and last two sources are capped at twice their size. The rest split the other 700 2:1.
    sizes = {"Z": 10, "a": 300, "é": 300, "😀": 290, None: 100}
    docs = create_documents_with_source(
        spark, [(None, "word " * size, source) for source, size in sizes.items()]
    )
    targets = dict(
        plan_mix(docs, repeating_weights([5, 2, 1]), 1.5, 2)
        .select("source", "target")
        .collect()
    )
    assert targets == pytest.approx(
        {"Z": 20, "a": 700 * 2 / 3, "é": 700 / 3, "😀": 580, None: 200}
    )


def test_job_plans_valid_mix_for_sample_data(spark, sample_data):
    plan = jobs.source_mix(spark, sample_data)
    sizes = [
        (key, len(split_words(text)))
        for key, text in read_table_rows(sample_data, "documents", "doc_id", "text")
    ]
    assert collect_sorted_rows(plan.select("doc_id", "size")) == sizes
    assert_systematic_sampling(plan)
    targets = dict(plan.select("source", "target").collect())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(size for _, size in sizes))
    assert plan.where("taken != copies * size OR taken > 2 * size").isEmpty()
    assert not re.search("Python|Arrow", get_physical_plan(plan))


def test_sampling_is_independent_of_partitioning_with_skew_and_edge_cases(
    spark, as_if_large
):
    rng = Random(0)
    rows = [
        (*row, rng.choice([None, "", "odd"])) for row in make_edge_case_documents()
    ] + [(1, None, "wordless")]
    rows += [
        (key % 200, "w " * rng.choice([5, 5, 5, key]), "hot") for key in range(400)
    ]
    weights = fixed_weights({"hot": 1, None: 0.2, "": 3, "wordless": 9})
    docs = create_documents_with_source(spark, rows)
    plans = [
        plan_mix(docs.repartition(num_partitions), weights, 0.3, 3, seed)
        for num_partitions, seed in [(1, 0), (7, 0), (7, 1)]
    ]
    assert_systematic_sampling(plans[0])
    assert collect_sorted_rows(plans[0]) == collect_sorted_rows(
        plans[1]
    ) != collect_sorted_rows(plans[2]) and plans[0].count() == len(rows)
    assert (
        plans[0]
        .where("source IN ('odd', 'wordless') AND (copies > 0 OR target > 0)")
        .isEmpty()
    )


def test_emits_full_rows_with_planned_copy_counts(spark):
    rows = (
        [(key, "a b c", "xyz"[key % 3]) for key in range(60)]
        + [(None, "d e", None)] * 5
        + [(70, None, "x")]
    )
    docs = create_documents_with_source(spark, rows)
    mix_options = {"weights": repeating_weights([5, 2, 1]), "share": 1.2}
    mixed = mix_sources(docs, **mix_options)
    planned_copies = Counter()
    for row in plan_mix(docs, **mix_options).collect():
        planned_copies[row.doc_id] += row.copies
    assert mixed.dtypes == docs.dtypes and set(
        collect_sorted_rows(mixed.select("doc_id", "text", "source"))
    ) < set(rows)
    assert (
        Counter(row.doc_id for row in mixed.where("copies = 'extra'").collect())
        == planned_copies
    )


def test_empty_input(spark):
    assert mix_sources(
        create_documents_with_source(spark, []), repeating_weights([1])
    ).isEmpty()
