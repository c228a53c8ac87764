"""Check that table updates are idempotent and give the same result when applied incrementally."""

from playledger.plans import warehouse
from playledger.plans.sql import equivalent_sql
from playledger.sources.inputs import read_inputs
from playledger.sources.warehouse import Warehouse
from tests.odd_rows import reply
from tests.support import assert_matches_sql, assert_rows_equal, write_inputs


def test_library_upsert_is_idempotent_and_order_independent(spark, odd_data, tmp_path):
    libraries_df, responses_df = read_inputs(
        spark, odd_data, "owned_games", "api_responses"
    )
    for batch_filter in ("fetch_id >= 150", "fetch_id < 150", "fetch_id < 200"):
        merged_df = warehouse.merge_libraries(
            libraries_df, responses_df.filter(batch_filter), str(tmp_path)
        )
    assert_matches_sql(merged_df, odd_data, equivalent_sql("libraries_upsert"))


def test_user_index_grows_without_changing_or_reusing_indices(spark, tmp_path):
    responses = [
        reply(1, "late", "owned", 2, {}),
        reply(2, "soon", "owned", 1, {}),
        reply(3, "a", "owned", 0, {}),
    ]
    data_dir = write_inputs(
        tmp_path / "data",
        user_index=[(0, "a"), (3, "b"), (9, "a")],
        api_responses=responses,
    )
    expected_index = [("a", 0), ("b", 3), ("soon", 10), ("late", 11)]
    output_dir = f"{tmp_path}/output"
    assert_rows_equal(
        warehouse.user_index_extend(spark, data_dir, output_dir),
        [(*pair, pair[1] > 9) for pair in expected_index],
    )

    write_inputs(tmp_path / "data", api_responses=[reply(4, "next", "owned", 0, {})])
    expected_index.append(("next", 12))
    assert_rows_equal(
        warehouse.user_index_extend(spark, data_dir, output_dir),
        [(*pair, pair[1] == 12) for pair in expected_index],
    )
    assert_rows_equal(
        Warehouse(spark, output_dir).read("user_index").select("user_id", "user_idx"),
        expected_index,
    )
