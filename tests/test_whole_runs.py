"""End-to-end tests for the crawl-to-dashboard and crawl-to-warehouse pipelines, replays, and model export.

All accounts, pages, applications and corrupt records are synthetic.
"""

from dataclasses import replace

import pytest

from playledger.cli import main
from playledger.operators.loans import export
from playledger.operators.loans.scoring import in_process_service
from playledger.plans import loans
from playledger.plans.crawl import CrawlSource, run_crawl
from playledger.plans.replay import CallTables, get_call_outcomes, replay_failed_calls
from playledger.plans.warehouse import flatten_table_values
from playledger.sources import files
from playledger.sources.remote import Transport
from playledger.sources.warehouse import Warehouse
from tests import odd_rows
from tests.odd_rows import PROFILE_URL_PREFIX, friend_list, library, member_block, reply
from tests.support import (
    assert_rows_equal,
    timestamp_at_hour,
    create_df,
    make_failing_connector,
    collect_sorted_rows,
    write_inputs,
)


def stop(*_):
    raise OSError("stopped")


def make_recorded_site(spark, *responses):
    """Build a recorded crawl source with accounts 1, 2 and 3 and the given (account, endpoint, content) responses."""
    member_pages = [
        (
            0,
            0,
            1,
            "list",
            timestamp_at_hour(0),
            "".join(member_block(f"user{account}") for account in "123"),
        )
    ]
    profile_pages = [
        (
            int(account),
            f"{PROFILE_URL_PREFIX}user{account}",
            timestamp_at_hour(0),
            f'"steamid":"{account}"',
        )
        for account in "123"
    ]
    api_responses = [
        reply(fetch_id, account, endpoint, 0, content)
        for fetch_id, (account, endpoint, content) in enumerate(responses)
    ]
    tables = {
        "member_pages": member_pages,
        "profile_pages": profile_pages,
        "api_responses": api_responses,
    }
    return CrawlSource.recorded(
        *[create_df(spark, name, rows) for name, rows in tables.items()]
    )


@pytest.fixture
def catalog(tmp_path):
    (path := tmp_path / "catalog").write_text(
        '{"steam_appid": 5, "name": "a", "pc_requirements": {"minimum": "x"}}\n{"'
    )
    return str(path)


def test_crawl_rejects_failed_requests_without_keeping_them_in_memory(spark, tmp_path):
    source = replace(
        make_recorded_site(spark),
        api=Transport(make_failing_connector()),
        max_parallel=1,
    )
    rejects_df = run_crawl(source, str(tmp_path))["rejects"].select("steamid", "reason")
    assert_rows_equal(
        rejects_df, [(account, "ConnectionError: 0 in memory") for account in "123"] * 4
    )


def test_warehouse_loads_from_crawl_output(spark, tmp_path, catalog):
    players = {
        "1": {
            "steamid": "other",
            "personaname": "Ann",
            "profileurl": f"{PROFILE_URL_PREFIX}ann/",
        },
        "2": {"steamid": "2"},
    }
    summaries = [
        (account, "summary", {"players": [player]})
        for account, player in players.items()
    ]
    friends = [
        ("2", "friends", friend_list("2", "9", "1", None, "1")),
        ("3", "friends", friend_list("3")),
    ]
    run_crawl(make_recorded_site(spark, *summaries, *friends), f"{tmp_path}/crawl")
    main(
        [
            "stock",
            f"{tmp_path}/warehouse",
            f"{tmp_path}/crawl",
            catalog,
            "--tables",
            "u",
            "f",
            "g",
        ]
    )

    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    first_friend = {
        "friends[1].steamid": "1",
        "friends[1].url": f"{PROFILE_URL_PREFIX}ann/",
        "friends[1].name": "Ann",
    }
    expected = {
        ("u", "1"): {"steamid": "1", "name": "Ann", "custom_url": "ann"},
        ("u", "2"): {"steamid": "2"},
        ("f", "2"): {"steamid": "2", **first_friend, "friends[2].steamid": "9"},
        ("f", "3"): {"steamid": "3"},
        ("g", "5"): {"id": "5", "name": "a", "pc_requirements.minimum": "x"},
    }
    flattened_df = flatten_table_values({name: warehouse.read(name) for name in "ufg"})
    assert_rows_equal(
        flattened_df,
        [
            (*row_key, *field)
            for row_key, fields in expected.items()
            for field in fields.items()
        ],
    )
    assert dict(warehouse.read("u").dtypes)["level"] == "string"
    assert_rows_equal(
        warehouse.read("u_rejects").drop("file_path"),
        [('{"steamid":"3"}', "the stub of a failed request")],
    )
    assert_rows_equal(
        warehouse.read("g_rejects").drop("file_path"), [('{"', "not one JSON object")]
    )


def test_interrupted_replay_does_not_lose_or_duplicate_records(
    spark, tmp_path, monkeypatch
):
    terms = ["36", "48", "48", "72", "x"]
    applications = [
        odd_rows.APPLICATION | {"application_id": i, "term": term}
        for i, term in enumerate(terms)
    ]
    data_dir = write_inputs(
        tmp_path / "data",
        loan_applications=applications,
        **odd_rows.make_scorer_tables(),
    )
    loans.loan_score_by_service(spark, data_dir, f"{tmp_path}/out")
    tables = CallTables.open(Warehouse(spark, f"{tmp_path}/out"))
    model = loans.load_tree_model(spark, data_dir)

    def collect_outcomes():
        return [row[1:3] for row in collect_sorted_rows(get_call_outcomes(tables))]

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(tables.rejects, "rewrite", stop)
        replay_failed_calls(tables, in_process_service(model, [48]))
    replay_failed_calls(tables, in_process_service(model, []))
    assert collect_outcomes() == [
        ("scored", 1),
        ("recovered", 2),
        ("recovered", 2),
        ("failed", 2),
        ("rejected", 0),
    ]

    for _ in range(2):
        replay_failed_calls(tables, in_process_service(model))
    assert collect_outcomes() == [
        ("scored", 1),
        ("recovered", 2),
        ("recovered", 2),
        ("recovered", 3),
        ("rejected", 0),
    ]


def evaluate_tree_ensemble(nodes, inputs):
    """Sum the leaf values reached in the exported trees. Numeric inputs are keyed by feature, categorical by field."""
    total = 0
    for root_id in {node.root_id for node in nodes.values()}:
        node = nodes[root_id]
        while not node.is_leaf:
            if node.yes_values is not None:
                child_by_category = dict.fromkeys(
                    node.yes_values, node.yes_id
                ) | dict.fromkeys(node.no_values, node.no_id)
                node = nodes[child_by_category.get(inputs[node.field], node.missing_id)]
            elif (value := inputs[node.feature]) is None:
                node = nodes[node.missing_id]
            else:
                node = nodes[node.yes_id if value < node.threshold else node.no_id]
        total += node.leaf_value
    return total


def test_exported_nodes_reproduce_saved_model_predictions(spark, tmp_path, monkeypatch):
    rates = {" 12.50%": 0.125, "25%": 0.25, "n/a": None}
    terms = {" 36 months": 1, " 60 months": 0, "48": 0, "": None}
    # The last purpose and income appear only in holdout applications; that income falls exactly on a split threshold.
    purposes = ["car", "Car", None, "boat"]
    incomes = ["10", "12", "11"]
    applications = []
    for i in range(1_500):
        is_holdout = i >= 1_200
        option_indices = [
            i % 3,
            i // 3 % 4,
            i // 12 % (3 + is_holdout),
            i // 50 % (2 + is_holdout),
        ]
        options = {
            "int_rate": rates,
            "term": terms,
            "purpose": purposes,
            "annual_inc": incomes,
        }
        fields = {
            field: list(values)[index]
            for (field, values), index in zip(options.items(), option_indices)
        }
        roi = sum(index == 0 for index in option_indices) / 10
        applications.append(
            fields
            | {
                "application_id": i,
                "applied_at": timestamp_at_hour(0 if is_holdout else -5_000),
                "roi": roi,
            }
        )
    data_dir = write_inputs(tmp_path / "data", loan_applications=applications)
    output_dir = f"{tmp_path}/out"
    predictions = collect_sorted_rows(
        loans.loan_train_return_model(spark, data_dir, output_dir)
    )

    monkeypatch.delattr(loans, "train_and_save")
    nodes = {
        node.node_id: node
        for node in loans.loan_export_model_nodes(spark, data_dir, output_dir).collect()
    }
    assert {node.field for node in nodes.values()} == {
        None,
        "int_rate",
        "term",
        "purpose",
        "annual_inc",
    }
    for i, _, prediction in predictions:
        row = applications[i]
        numeric_features = {
            "int_rate": rates[row["int_rate"]],
            "term_ 36 months": terms[row["term"]],
        }
        assert evaluate_tree_ensemble(
            nodes, row | numeric_features | {"annual_inc": int(row["annual_inc"])}
        ) == pytest.approx(prediction, abs=1e-12)

    validated_version = files.require_latest_version(
        spark, f"{output_dir}/return_model_export"
    )
    monkeypatch.setattr(export, "TOLERANCE", -1)
    with pytest.raises(RuntimeError, match="differs"):
        loans.loan_export_model_nodes(spark, data_dir, output_dir)
    assert (
        files.require_latest_version(spark, f"{output_dir}/return_model_export")
        == validated_version
    )
