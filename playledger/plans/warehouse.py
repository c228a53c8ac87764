"""Jobs that load, update and validate the recommender's warehouse tables."""

import uuid
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    get,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from playledger.functions.nested import flatten_scalars
from playledger.operators.crawl import profiles, quality, user_index
from playledger.operators.crawl.replies import (
    RECENCY_ORDER,
    get_latest_profiles,
    get_latest_libraries,
)
from playledger.operators.games import catalog
from playledger.operators.games.libraries import (
    PACKED_GAMES_TYPE,
    count_owners_and_players,
    pack_games,
    once_each,
    pack_max_playtime,
)
from playledger.operators.ranking import last_per_group
from playledger.operators.rejects import filter_accepted, filter_rejected
from playledger.schemas import INPUT_SCHEMAS, PROFILE_SCHEMA, struct_of
from playledger.sources.inputs import read_input, read_inputs
from playledger.sources.jsonl import (
    CORRUPT_COLUMN,
    drop_corrupt,
    read_jsonl_with_errors,
    read_jsonl,
    read_lines,
)
from playledger.sources.keyed_table import KeyedTable
from playledger.sources.warehouse import Warehouse
from playledger.workspace import run_concurrently, materialize, resolve_output_folder

_LIBRARIES_SCHEMA = f"steamid STRING, version STRUCT<fetched_at: TIMESTAMP, fetch_id: BIGINT>, games {PACKED_GAMES_TYPE}"


def load_with_rejects(
    warehouse: Warehouse, name: str, validated_df: DataFrame, *reject_columns: str
) -> DataFrame:
    """Overwrite a table with the valid rows, and ``NAME_rejects`` with the ``reject_columns`` of the invalid rows."""
    validated_df = materialize(validated_df)
    load_tasks = [
        partial(warehouse.load, name, filter_accepted(validated_df)),
        partial(
            warehouse.load,
            f"{name}_rejects",
            filter_rejected(validated_df, *reject_columns),
        ),
    ]
    return run_concurrently(warehouse.spark, load_tasks)[0]


def load_json_table(
    warehouse: Warehouse, path: str, name: str, schema: str
) -> DataFrame:
    """Create or overwrite a table from a JSON Lines file using ``schema``, dropping corrupt records."""
    return warehouse.load(
        name,
        drop_corrupt(
            read_jsonl(warehouse.spark, path, f"{schema}, {CORRUPT_COLUMN} STRING")
        ),
    )


def _load_from_lines(
    warehouse: Warehouse, name: str, rows: DataFrame, lines: DataFrame
) -> DataFrame:
    """Overwrite a table with ``rows``, and ``NAME_rejects`` with the source ``lines`` that have an error."""
    load_tasks = [
        partial(warehouse.load, name, rows),
        partial(
            warehouse.load,
            f"{name}_rejects",
            filter_rejected(lines, "line_no.file_path", "line"),
        ),
    ]
    return run_concurrently(warehouse.spark, load_tasks)[0]


def load_catalog_file(
    warehouse: Warehouse, path: str, name: str = "games"
) -> DataFrame:
    """Overwrite the nested games table from a catalog file, and ``NAME_rejects`` with the file's invalid lines."""
    entries_df = materialize(catalog.parse_catalog(read_lines(warehouse.spark, path)))
    games_df = filter_accepted(entries_df).select(
        col("steam_appid").try_cast("int").alias("id"), "*"
    )
    return _load_from_lines(
        warehouse, name, games_df.drop("steam_appid", "line_no", "line"), entries_df
    )


def _reject_where(lines: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``error`` on the valid lines that match ``condition`` and store their parsed fields in ``line`` as JSON."""
    should_reject = col("error").isNull() & condition
    record_json = to_json(struct(*lines.drop("line_no", "line", "error").columns))
    updates = {"line": record_json, "error": lit(reason)}
    return lines.withColumns(
        {
            name: when(should_reject, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def _read_summary_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a summary file, keyed by the requested account ID if present. Flag failed-request stubs and missing IDs."""
    lines = read_jsonl_with_errors(
        spark, path, f"requested_id STRING, {PROFILE_SCHEMA}"
    )
    null_checks = [
        isnull(name)
        for name in ["requested_id", *struct_of(PROFILE_SCHEMA).names]
        if name != "steamid"
    ]
    lines = _reject_where(
        lines, reduce(Column.__and__, null_checks), "the stub of a failed request"
    )
    return _reject_where(
        lines.withColumn("steamid", coalesce("requested_id", "steamid")),
        isnull("steamid"),
        "no steamid",
    )


def load_warehouse(
    warehouse: Warehouse,
    summaries_path: str,
    friends_path: str,
    catalog_path: str,
    users_table: str = "users",
    friends_table: str = "friends",
    games_table: str = "games",
) -> dict[str, DataFrame]:
    """Overwrite the users, friends and games tables from the crawl and catalog files, and return them by name.

    Corrupt lines and failed-request stubs go to each table's ``NAME_rejects``. Summaries are deduplicated by account,
    keeping the last one. If a table fails to load, its existing rows are preserved.
    """
    spark = warehouse.spark
    summaries_df = materialize(_read_summary_lines(spark, summaries_path))
    profiles_df = last_per_group(
        filter_accepted(summaries_df), ["steamid"], ["line_no"]
    )

    def load_friends() -> DataFrame:
        lines = read_jsonl_with_errors(
            spark, friends_path, INPUT_SCHEMAS["friend_lists"]
        )
        lines = materialize(_reject_where(lines, isnull("steamid"), "no steamid"))
        return _load_from_lines(
            warehouse,
            friends_table,
            profiles.build_friend_records(filter_accepted(lines), profiles_df),
            lines,
        )

    load_tasks = {
        users_table: partial(
            _load_from_lines,
            warehouse,
            users_table,
            profiles.build_user_records(profiles_df),
            summaries_df,
        ),
        friends_table: load_friends,
        games_table: partial(load_catalog_file, warehouse, catalog_path, games_table),
    }
    return dict(zip(load_tasks, run_concurrently(spark, load_tasks.values())))


def flatten_table_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Flatten tables to one row per non-null scalar for comparing loads. Each table's first column is the row ID."""

    def flatten_table(name: str, rows: DataFrame) -> DataFrame:
        values = concat(
            *[
                flatten_scalars(rows[field.name], field.dataType, lit(field.name))
                for field in rows.schema
            ]
        )
        return rows.select(
            lit(name).alias("table_name"),
            rows[0].cast("string").alias("row_id"),
            inline(values),
        )

    return reduce(
        DataFrame.union, [flatten_table(*table) for table in tables.items()]
    ).filter(col("value").isNotNull())


def games_overview(games: DataFrame) -> DataFrame:
    """Return a flat summary of each row in the ``games`` table."""
    return games.select(
        "id",
        "name",
        "type",
        "is_free",
        "required_age",
        "header_image",
        col("platforms.linux").alias("on_linux"),
        col("price.final").alias("final_price"),
        col("metacritic.score").alias("critic_score"),
        col("release_date.release_date").alias("released"),
        get("developers", 0).alias("first_developer"),
        array_size("genres").alias("genre_count"),
        array_size("categories").alias("category_count"),
    )


def warehouse_load_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each account's latest profile into the ``users`` table."""
    profiles_df = get_latest_profiles(
        read_input(spark, data_dir, "api_responses"), *profiles.USER_FIELDS
    )
    return (
        Warehouse(spark, output_dir)
        .load("users", profiles.build_user_records(profiles_df))
        .drop("level")
    )


def warehouse_load_friends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each account's friends, with their profile URLs and names, into the nested ``friends`` table."""
    friend_lists_df, responses_df = read_inputs(
        spark, data_dir, "friend_lists", "api_responses"
    )
    friends_df = profiles.build_friend_records(
        friend_lists_df, get_latest_profiles(responses_df, *profiles.FRIEND_FIELDS)
    )
    loaded_df = Warehouse(spark, output_dir).load("friends", friends_df)
    return loaded_df.select(
        "steamid", inline("friends").alias("friend_id", "url", "name")
    )


def merge_libraries(
    stored_df: DataFrame, responses_df: DataFrame, folder: str
) -> DataFrame:
    """Upsert library responses into the table in ``folder``, seeding it from ``stored_df`` if it is new.

    A response replaces an account's entire library only if it is newer than the table's version. The merge is
    therefore idempotent, and batches of responses can be applied in any order.
    """
    table = KeyedTable(stored_df.sparkSession, folder, _LIBRARIES_SCHEMA, ["steamid"])
    if table.is_new():
        table.upsert(
            pack_max_playtime(stored_df).withColumn("version", lit(None)), "stored"
        )

    incoming_df = get_latest_libraries(responses_df).withColumns(
        {"version": struct(*RECENCY_ORDER), "games": pack_games()}
    )
    current_versions_df = (
        table.read().select("steamid", col("version").alias("held")).dropna()
    )
    updates_df = incoming_df.join(current_versions_df, "steamid", "left").filter(
        "held IS NULL OR version > held"
    )
    table.upsert(
        updates_df.withColumn("games", once_each(col("games"))), uuid.uuid4().hex
    )

    source = when(col("version").isNull(), "stored").otherwise("fresh")
    return table.read().select(
        "steamid",
        inline("games").alias("appid", "playtime_forever"),
        source.alias("source"),
    )


def libraries_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly crawled libraries into the library table and return every account's games."""
    stored_df, responses_df = read_inputs(
        spark, data_dir, "owned_games", "api_responses"
    )
    return merge_libraries(
        stored_df, responses_df, f"{resolve_output_folder(spark, output_dir)}/libraries"
    )


def user_index_extend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign indices to new accounts in the ``user_index`` table, preserving the existing ones that models rely on."""
    stored_df, responses_df = read_inputs(
        spark, data_dir, "user_index", "api_responses"
    )
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.table("user_index", INPUT_SCHEMAS["user_index"])

    # The stored index still has the indices that deduplication dropped from the table, so they are never reassigned.
    existing_df = table.read().unionByName(stored_df)
    extended_df = materialize(
        user_index.extend_index(
            existing_df, responses_df, user_index.get_next_user_idx(existing_df)
        )
    )
    table.rewrite(extended_df)
    return extended_df


def stored_inputs_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the recommender's stored inputs for duplicates, gaps and accounts missing from the user index."""
    tables = read_inputs(
        spark, data_dir, "owned_games", "friend_lists", "recent_games", "user_index"
    )
    return quality.audit_inputs(*tables)


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find owned games that a catalog join would drop or duplicate because of missing or duplicate entries."""
    owned_games_df, lines = read_inputs(spark, data_dir, "owned_games", "game_details")
    return catalog.find_catalog_mismatches(
        count_owners_and_players(pack_max_playtime(owned_games_df)),
        catalog.get_catalog_entries(lines, *catalog.DISPLAY_FIELDS),
    )
