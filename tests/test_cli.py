"""Test the CLI in-process using the shared test Spark session."""

import pytest

from playledger.cli import main
from playledger.plans.registry import all_jobs
from playledger.plans.sql import equivalent_sql
from playledger.sources.warehouse import read_table
from tests.support import assert_matches_sql


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert [
        line.split()[0] for line in capsys.readouterr().out.splitlines()[::2]
    ] == list(all_jobs())


def test_run_applies_job_options_and_saves_result(spark, odd_data, tmp_path):
    main(
        [
            "run",
            "recommend_trending_by_genre",
            odd_data,
            "k=2",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    sql = f"FROM ({equivalent_sql('recommend_trending_by_genre')}) WHERE rank <= 2"
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/result"), odd_data, sql)
    with pytest.raises(SystemExit, match="no option colour"):
        main(["run", "catalog_gaps", odd_data, "colour=red"])


def test_score_is_idempotent_across_table_compaction(spark, odd_data, tmp_path):
    warehouse_args = [str(tmp_path), "--database", "lending"]
    score_command = [
        "score",
        *warehouse_args,
        f"{odd_data}/loan_messages.parquet",
        "--model-dir",
        odd_data,
        "--once",
    ]
    for command in (score_command, ["compact", *warehouse_args, "orc"], score_command):
        main(command)
    assert_matches_sql(
        read_table(spark, "lending.predictions"),
        odd_data,
        equivalent_sql("loan_stream_score_model"),
    )
