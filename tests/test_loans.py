"""Tests for cleaning, scoring and model training on synthetic loan applications."""

import json
from dataclasses import replace

import numpy as np
import pytest

from playledger.operators.loans.cleaning import (
    INTEGER_RULES,
    TEXT_RULES,
    clean,
    optional_decimal,
)
from playledger.operators.loans.scoring import (
    in_process_service,
    score_with_model,
    score_with_all_features,
    score_with_service,
)
from playledger.operators.loans.training import (
    load_return_model,
    predict_returns,
    train_return_model,
)
from playledger.operators.loans.trees import Node, TreeModel
from playledger.plans import loans
from playledger.plans.sql import equivalent_sql
from playledger.sources.inputs import read_input
from playledger.sources.remote import sequential_client
from playledger.sources.topics import FolderTopic
from playledger.sources.warehouse import Warehouse
from tests import odd_rows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at_hour,
    create_df,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)

REJECTED = "rejected"


def create_applications_df(spark, row_overrides):
    rows = [
        odd_rows.APPLICATION | {"application_id": i} | overrides
        for i, overrides in enumerate(row_overrides)
    ]
    return create_df(spark, "loan_applications", rows)


def test_each_rule_set_cleans_or_rejects_field_values(spark):
    # (field, raw text, expected with INTEGER_RULES, expected with TEXT_RULES)
    cases = [
        ("bc_util", "41.5", 0, 41.5),
        ("bc_util", None, REJECTED, 0),
        ("bc_util", "n/a", 0, REJECTED),
        ("dti", "nonsense", 0, 0),
        ("annual_inc", "RENT", 0, 0),
        ("annual_inc", "OWN", 0, REJECTED),
        ("annual_inc", "", 0, REJECTED),
        ("annual_inc", "52000.5", 0, REJECTED),
        ("annual_inc", "-5", 0, -5),
        ("fund_rate", "80", 0, 80),
        ("term", " 48 months", 48, 48),
        ("term", "", REJECTED, 0),
        ("loan_amnt", "", REJECTED, 0),
        ("int_rate", None, REJECTED, REJECTED),
        ("member_id", " 7", 7, REJECTED),
        ("member_id", "2147483648", REJECTED, REJECTED),
    ]
    raw_df = create_applications_df(spark, [{field: text} for field, text, *_ in cases])
    cleaned_rows = [
        clean(raw_df, rules).orderBy("application_id").collect()
        for rules in (INTEGER_RULES, TEXT_RULES)
    ]
    for (field, text, *expected), *rows in zip(cases, *cleaned_rows, strict=True):
        assert [
            REJECTED if field in (row.error or "") else row[field] for row in rows
        ] == expected, (field, text)


def test_single_cleaning_rule_can_be_overridden(spark):
    assert (
        clean(
            create_applications_df(spark, [{}]), {**TEXT_RULES, "dti": optional_decimal}
        )
        .first()
        .dti
        == 7.25
    )


def test_rerun_overwrites_predictions_and_rejects(spark, odd_data, tmp_path):
    for _ in range(2):
        predictions_df = loans.loan_score_batch(spark, odd_data, str(tmp_path)).select(
            "application_id"
        )
    rejects_df = (
        Warehouse(spark, str(tmp_path))
        .read("archive_predictions_rejects")
        .where("reason LIKE 'unreadable: %'")
    )
    assert_rows_equal(
        predictions_df.union(rejects_df.select("application_id")),
        [(i,) for i in range(300)],
    )


def test_model_exceeding_expression_node_limit_gives_same_scores(spark, odd_data):
    model = replace(loans.load_tree_model(spark, odd_data), max_expression_nodes=0)
    scored_df = score_with_all_features(
        read_input(spark, odd_data, "loan_applications"), model
    )
    assert_matches_sql(scored_df, odd_data, equivalent_sql("loan_score_all_fields"))


def test_all_scorers_round_ties_consistently(spark):
    nodes = {0: Node(False, "dti", 1.0, 3, 3, 3, 0.0)}
    nodes |= {
        key: Node(True, "", 0.0, key, key, key, value)
        for key, value in {3: 0.0137, 1: 0.037, 2: 0.0118}.items()
    }
    model = TreeModel(nodes, [0, 1, 2], {})
    cleaned_df = clean(create_applications_df(spark, [{}]), TEXT_RULES)
    scored_dfs = [
        score_with_model(cleaned_df, variant)
        for variant in (model, replace(model, max_expression_nodes=0))
    ]
    assert {
        df.first().score
        for df in [
            *scored_dfs,
            score_with_service(cleaned_df, in_process_service(model)),
        ]
    } == {0.063}


def test_tree_model_with_cycle_is_rejected(spark):
    model = TreeModel({1: Node(False, "dti", 0.0, 1, 1, 1, 0.0)}, [1], {})
    with pytest.raises(ValueError, match="never reaches a leaf"):
        score_with_model(clean(create_applications_df(spark, [{}]), TEXT_RULES), model)


def test_failed_service_call_affects_only_its_own_row(spark):
    responses = {36: '{"data": "0.1", "status": "fine"}', 48: "busy", 50: None}
    cleaned_df = clean(
        create_applications_df(
            spark, [{"term": term} for term in ("36", "48", "50", "60", "x", "36")]
        ),
        TEXT_RULES,
    )
    scored_df = score_with_service(
        cleaned_df.coalesce(1),
        lambda: sequential_client(lambda text: responses[json.loads(text)["term"]]),
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            scored_df.select("application_id", "score", "error")
        )
    ] == [
        (0.1, None),
        (None, "unreadable reply: busy"),
        (None, "unreadable reply"),
        (None, "call failed: KeyError: 60"),
        (None, "unreadable: term 'x'"),
        (0.1, None),
    ]


def test_client_errors_and_missing_or_invalid_responses_fail_only_offending_rows(spark):
    def client(requests):
        terms = [json.loads(text)["term"] for text in requests]
        if 1 in terms:
            raise OSError("overloaded")
        return [
            {3: 0.5, 4: "\ud800"}.get(term, '{"data": "0.1"}')
            for term in terms
            if term != 2
        ]

    terms = [36, 1, 36, 36, 2, 36, 3, 4, 36]
    cleaned_df = clean(
        create_applications_df(spark, [{"term": str(term)} for term in terms]),
        TEXT_RULES,
    ).coalesce(1)
    scored_rows = collect_sorted_rows(
        score_with_service(cleaned_df, lambda: client).select(
            "application_id", "score", "error"
        )
    )
    assert [(score, bool(error)) for _, score, error in scored_rows] == [
        (0.1, False) if term == 36 else (None, True) for term in terms
    ]


def test_service_and_model_scores_match_when_rate_overflows_double(spark, odd_data):
    cleaned_df = clean(
        create_applications_df(spark, [{}, {"int_rate": "9" * 400}, {}]), TEXT_RULES
    ).coalesce(1)
    model = loans.load_tree_model(spark, odd_data)
    columns = ["application_id", "score", "error"]
    service_df = score_with_service(cleaned_df, in_process_service(model))
    assert_rows_equal(
        service_df.select(columns),
        collect_sorted_rows(score_with_model(cleaned_df, model).select(columns)),
    )


@pytest.mark.parametrize(
    "job", [loans.loan_feed_publish_plain, loans.loan_feed_publish_keyed]
)
def test_topic_contains_published_records(spark, odd_data, tmp_path, job):
    topic = FolderTopic(str(tmp_path))
    job(spark, odd_data, topic=topic)
    assert_matches_sql(topic.records(spark), odd_data, equivalent_sql(job.__name__))


def test_trained_model_outperforms_mean_baseline_on_holdout_and_is_saved(
    spark, sample_data, tmp_path, caplog
):
    with caplog.at_level("INFO", "playledger"):
        predictions_df = loans.loan_train_return_model(
            spark, sample_data, str(tmp_path)
        )
    baseline_sql = "SELECT avg(roi) FROM loan_applications WHERE isfinite(roi) AND applied_at < '2023-10-01 00:00:00+00'"
    settled_pdf = predictions_df.toPandas().dropna()
    mean_roi = run_sql(sample_data, baseline_sql)[0][0].as_py()
    assert np.linalg.norm(
        settled_pdf.roi - settled_pdf.predicted_roi
    ) <= 0.9 * np.linalg.norm(settled_pdf.roi - mean_roi)
    assert "root mean squared error" in caplog.text

    holdout_df = read_input(spark, sample_data, "loan_applications").where(
        "applied_at >= '2023-10-01T00:00:00Z'"
    )
    reloaded_predictions_df = predict_returns(
        holdout_df, load_return_model(spark, f"{tmp_path}/return_model")
    )
    assert_rows_equal(
        reloaded_predictions_df.select(*predictions_df.columns),
        collect_sorted_rows(predictions_df),
    )


def test_training_excludes_holdout_loans_and_prediction_keeps_dirty_rows(
    spark, tmp_path
):
    applications = odd_rows.tables()["loan_applications"]
    holdout_ids = {
        row["application_id"]
        for row in applications
        if row["applied_at"] and row["applied_at"] >= timestamp_at_hour(-92 * 24)
    }
    applications = [
        (
            row | {"roi": 50.0, "purpose": "new"}
            if row["application_id"] in holdout_ids
            else row
        )
        for row in applications
    ]
    predictions = collect_sorted_rows(
        loans.loan_train_return_model(
            spark, write_inputs(tmp_path, loan_applications=applications)
        )
    )
    assert [row[0] for row in predictions] == sorted(holdout_ids) and all(
        -0.3 < row[2] < 0.4 for row in predictions
    )


def test_model_learns_every_category_of_high_cardinality_feature(spark, as_if_large):
    training_df = create_applications_df(
        spark, [{"purpose": f"p{i % 200}", "roi": i % 2 * 0.4} for i in range(600)]
    )
    predictions_pdf = predict_returns(
        training_df, train_return_model(training_df)
    ).toPandas()
    assert (
        len(predictions_pdf) == 600
        and (predictions_pdf.roi - predictions_pdf.predicted_roi).abs().max() < 0.01
    )


def test_training_requires_a_settled_loan(spark):
    with pytest.raises(ValueError, match="no settled loan"):
        train_return_model(create_applications_df(spark, [{}]))
