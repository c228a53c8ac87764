"""Test file, table, database and topic I/O. The corrupt records are synthetic."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import concat, lit, raise_error

from playledger.operators.loans.scoring import PREDICTION_SCHEMA
from playledger.plans.predictions import LAYOUTS, compute_member_totals, rebuild_tables
from playledger.plans.warehouse import (
    games_overview,
    load_catalog_file,
    load_json_table,
)
from playledger.sources.jsonl import drop_corrupt, read_jsonl
from playledger.sources.keyed_table import KeyedTable
from playledger.sources.serving import (
    URL_SETTING,
    embedded_database,
    publish,
    get_serving_store,
)
from playledger.sources.topics import from_kafka_rows
from playledger.sources.views import run_sql_with_views
from playledger.sources.warehouse import TAB_SEPARATED, LookupSpec, Warehouse
from playledger.workspace import (
    CHECKPOINT_SETTING,
    OUTPUT_SETTING,
    resolve_output_folder,
    get_shared_root,
)
from tests.support import (
    assert_rows_equal,
    timestamp_at_hour,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

PREDICTIONS = [
    (member_id % 20, 1000 + member_id % 2, 500, 0.125, "success")
    for member_id in range(60)
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/ware house")


def write_lines_file(folder: Path, *lines: str) -> str:
    path = folder / f"lines{len(lines)}.json"
    path.write_text("\n".join(lines))
    return str(path)


def inject_failure(df):
    return df.filter(
        raise_error(concat(lit("planned stop "), df[0].cast("string"))).isNull()
    )


def test_only_valid_records_are_loaded_from_clean_and_corrupt_files(
    spark, tmp_path, warehouse
):
    clean_path = write_lines_file(tmp_path, '{"id": 1}')
    corrupt_path = write_lines_file(tmp_path, '{"id": 1}', '{"id": ', "{'id': 3}")
    for path in (clean_path, corrupt_path):
        assert drop_corrupt(read_jsonl(spark, path)).count() == 1
        assert_rows_equal(load_json_table(warehouse, path, "ids", "id INT"), [(1,)])


def test_catalog_load_casts_types_and_parses_nested_fields(tmp_path, warehouse):
    entry = '{"steam_appid": "7", "required_age": 999, "price": {"final": "5"}, "developers": "x", "genres": [{}]}'
    entry = entry.replace("{", '{"steam_appid": 6, ', 1)
    expected = [(7, *[None] * 6, 5, None, None, None, 1, None)]
    assert_rows_equal(
        games_overview(
            load_catalog_file(
                warehouse, write_lines_file(tmp_path, entry[:-1], "", entry)
            )
        ),
        expected,
    )
    assert_rows_equal(
        warehouse.read("games_rejects").select("line"), [(entry[:-1],), ("",)]
    )
    assert_rows_equal(
        games_overview(load_catalog_file(warehouse, write_lines_file(tmp_path, entry))),
        expected,
    )
    assert warehouse.read("games_rejects").isEmpty()


def test_delimited_table_has_no_header_and_sorts_columns_by_name(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table(
        "predictions", PREDICTION_SCHEMA, TAB_SEPARATED
    )
    table.append(create_df(spark, PREDICTION_SCHEMA, [(1, 2, 3, 0.125, "success")]))
    contents = [
        Path(urlsplit(file).path).read_text() for file in table.read().inputFiles()
    ]
    assert "".join(contents) == "2\t0.125\t3\t1\tsuccess\n"


def test_orc_table_groups_by_member_without_shuffle(spark, warehouse):
    table = warehouse.table("predictions", PREDICTION_SCHEMA, LAYOUTS["orc"])
    df = create_df(spark, PREDICTION_SCHEMA, PREDICTIONS)
    table.append(df)
    table.append_once(df, "batch")
    member_counts_df = table.read().groupBy("member_id").count()
    assert "Exchange" not in get_physical_plan(member_counts_df)
    assert_rows_equal(member_counts_df, [(member_id, 6) for member_id in range(20)])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_table_retains_rows_until_reset(spark, warehouse, layout):
    def open_table(reset=False):
        return warehouse.table("predictions", PREDICTION_SCHEMA, LAYOUTS[layout], reset)

    df = create_df(spark, PREDICTION_SCHEMA, PREDICTIONS)
    for write_id in ("first", "second", "second"):
        open_table().append_once(df, write_id)
    spark.sql(f"DROP TABLE {open_table().name}")
    assert_rows_equal(open_table().read().select(df.columns), PREDICTIONS * 2)
    assert open_table(reset=True).read().isEmpty()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_compaction_reduces_file_count_and_preserves_rows_after_failed_rewrite(
    spark, warehouse, layout
):
    table = warehouse.table("predictions", PREDICTION_SCHEMA, LAYOUTS[layout])
    for _ in range(3):
        table.append(create_df(spark, PREDICTION_SCHEMA, PREDICTIONS))
    original_rows = collect_sorted_rows(table.read())
    with pytest.raises(Exception, match="planned stop"):
        table.rewrite(inject_failure(table.read()))
    first, second = table.compact(), table.compact()
    assert (
        first.files_before
        > first.files_after
        == second.files_before
        == second.files_after
    )
    assert_rows_equal(table.read(), original_rows)


def test_rebuild_stores_each_prediction_once_in_both_layouts(spark, warehouse):
    timestamped_rows = [
        (*row, [None, timestamp_at_hour(-1), timestamp_at_hour(0)][i % 3])
        for i, row in enumerate(PREDICTIONS)
    ]
    df = create_df(
        spark, f"{PREDICTION_SCHEMA}, applied_at TIMESTAMP", timestamped_rows
    )
    rebuild_tables(warehouse, df)
    expected = [
        (layout, member_id, 3, 1500, 3 * (1000 + member_id % 2), 0.125)
        for layout in LAYOUTS
        for member_id in range(20)
    ]
    assert_rows_equal(
        compute_member_totals(rebuild_tables(warehouse, df, ["2024-01-01"])), expected
    )


def test_keyed_table_upserts_are_correct_across_compaction_failures_and_retries(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), "key INT, value INT", ["key"], max_parts=3
        )

    expected = {}
    for batch_id, keys in enumerate([range(20_000), [1, -1], [1, 2], [], [2, 3], [-1]]):
        updates_df = create_df(
            spark, "key INT, value INT", [(key, batch_id) for key in keys]
        )
        previous_state = dict(expected)
        if batch_id == 4:
            with pytest.raises(Exception, match="planned stop"):
                open_table().upsert(inject_failure(updates_df), "stream-4")
        for _ in range(2):
            open_table().upsert(updates_df, f"stream-{batch_id}")
        expected |= dict.fromkeys(keys, batch_id)
    table = open_table()
    assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(table.read(before="stream-5"), previous_state.items())

    active_folders = {
        str(Path(urlsplit(file).path).parent) for file in table.read().inputFiles()
    }
    assert len(active_folders) == 3 and min(active_folders).endswith("stream-0")
    assert (
        set(table.retired_folders())
        == set(map(str, tmp_path.iterdir())) - active_folders
    )


def test_lookup_prunes_buckets_by_key(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path),
            "key BIGINT, value INT",
            ["key"],
            max_parts=3,
            bucket_rows=100,
        )

    for batch_id, keys in enumerate([range(3_000), range(0, 900, 3), [6], [7]]):
        open_table().upsert(
            create_df(
                spark, "key BIGINT, value INT", [(key, batch_id) for key in keys]
            ),
            f"stream-{batch_id}",
        )
    keys_df = create_df(spark, "key INT", [(key,) for key in (3, 4, 6, 7, -1)])
    assert_rows_equal(open_table().lookup(keys_df), [(3, 1), (4, 0), (6, 2), (7, 3)])
    assert_rows_equal(
        open_table().lookup(keys_df.filter("key = 7"), before="stream-3"), [(7, 0)]
    )
    assert (
        spark.read.parquet(
            *open_table().lookup(keys_df.filter("key = 4")).inputFiles()
        ).count()
        < 250
    )


def test_database_round_trip_preserves_rows_and_enforces_unique_key(spark):
    database = embedded_database(spark, "round_trip")
    schema = "user_id STRING, rank BIGINT, name STRING"
    names = [None, "", 'it\'s "x"', "ñ☺😀", "x" * 40_000]
    unique_key = LookupSpec(("user_id", "rank"), unique=True)
    rows = [("70000000000000001", rank, name) for rank, name in enumerate(names)]
    for _ in range(2):
        assert_rows_equal(
            publish(database, "lists", create_df(spark, schema, rows), unique_key), rows
        )
    with pytest.raises(ValueError, match="repeat a key"):
        publish(database, "lists", create_df(spark, schema, rows * 2), unique_key)
    with pytest.raises(Exception, match="duplicate key"):
        create_df(spark, schema, rows).write.jdbc(
            "jdbc:derby:memory:round_trip", "lists", "append"
        )
    assert_rows_equal(database.read("lists").filter("name = ''"), [rows[1]])


@pytest.mark.parametrize("kind", ["warehouse", "database"])
def test_failed_or_incomplete_load_preserves_existing_rows(spark, warehouse, kind):
    store = warehouse if kind == "warehouse" else embedded_database(spark, "atomic")
    store.load("numbers", spark.range(10))
    with pytest.raises(Exception, match="planned stop"):
        store.load("numbers", spark.range(5).union(inject_failure(spark.range(5))))
    with pytest.raises(RuntimeError, match="holds 2 rows after an upload of 3"):
        publish(store, "numbers", spark.range(2), stored_rows=3)
    assert_rows_equal(store.read("numbers"), [(number,) for number in range(10)])
    if kind == "database":
        assert_rows_equal(
            store.read(
                "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') own"
            ),
            [("NUMBERS",)],
        )


def test_relational_serving_store_requires_database_url_on_cluster():
    with pytest.raises(RuntimeError, match=URL_SETTING):
        get_serving_store(
            SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"), conf={}),
            relational=True,
        )


def test_temp_views_are_statement_scoped_and_parameters_are_bound(spark):
    spark.range(1).createTempView("numbers")
    sql = "SELECT count(*), :text FROM (SELECT * FROM numbers WHERE id >= :least)"
    assert_rows_equal(
        run_sql_with_views(
            spark, sql, {"least": 3, "text": "' OR 1"}, numbers=spark.range(10)
        ),
        [(7, "' OR 1")],
    )
    assert spark.table("numbers").count() == 1 and spark.catalog.dropTempView("numbers")


def test_kafka_record_ids_are_unique_across_partitions(spark):
    schema = "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
    kafka_df = create_df(
        spark,
        schema,
        [
            (b"1 ", "ñ".encode(), 0, 5, timestamp_at_hour(1), 0),
            (None, None, 1, 5, timestamp_at_hour(2), 1),
        ],
    )
    assert_rows_equal(
        from_kafka_rows(kafka_df).drop("received_at"),
        [(5, "1 ", "ñ", timestamp_at_hour(1)), (2**48 + 5, None, None, None)],
    )


def test_output_folder_is_resolved_from_session_config(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    assert resolve_output_folder(spark).startswith(
        checkpoint_dir or spark.sparkContext.getCheckpointDir()
    )
    with settings(spark, {OUTPUT_SETTING: "/results"}):
        assert resolve_output_folder(spark).startswith("/results/")


def test_shared_root_does_not_fall_back_to_local_folder_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
