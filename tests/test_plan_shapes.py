"""Check that physical plans have the properties the jobs need to scale."""

import re

import pytest
from playledger.plans import crawl, loans, model, recommend, social
from playledger.sources.inputs import read_input
from tests.support import get_data_folder, get_physical_plan


@pytest.mark.parametrize(
    "job",
    [
        crawl.extract_active_members,
        crawl.extract_profile_ids,
        loans.loan_build_features,
        loans.loan_rule_disagreements,
        loans.loan_score_reasons,
        loans.scored_archive,
    ],
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, odd_data, job):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(job(spark, odd_data))
    )


def test_scans_prune_unused_columns(spark, odd_data):
    assert "description" not in get_physical_plan(loans.scored_archive(spark, odd_data))
    triples_plan = get_physical_plan(model.training_triples(spark, odd_data))
    assert (
        "img_icon_url" not in triples_plan
        and "Not(EqualTo(total_count,0))" in triples_plan
    )


def test_filter_on_parsed_fields_does_not_repeat_parsing(spark, odd_data):
    assert (
        get_physical_plan(crawl.extract_profile_ids(spark, odd_data)).count('"steamid"')
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        crawl.crawl_merge_worker_lists,
        loans.loan_frequency_encoding,
        recommend.recommend_from_friends_all,
        recommend.recommend_content_based,
        social.approx_game_audience,
    ],
)
def test_large_inputs_avoid_broadcasts_cartesian_joins_and_single_partitions(
    spark, odd_data, as_if_large, job
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition", get_physical_plan(job(spark, odd_data))
    )


def test_input_is_repartitioned_only_when_scan_parallelism_is_low(spark, odd_data):
    assert "Exchange" not in get_physical_plan(
        read_input(spark, odd_data, "loan_messages")
    )
    single_row_group_df = read_input(spark, get_data_folder("sf0.1"), "loan_messages")
    assert (
        single_row_group_df.rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
