"""Small test corpora. All texts are synthetic."""

import os
import re
from functools import cache
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tests.support import create_df, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = "row doc text_hash node tokens size copies digest pool start kept result unique score findings point".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, word_count: int, syllables: str = "ka lo mi ne su tra vé pon ß 語"
) -> str:
    rng = Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 5)))
        for _ in range(word_count)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, and duplicate texts, keys and rows."""
    texts = [
        None,
        "",
        " \t\r\n",
        "One",
        "one",
        "one\x0btwo",
        "a\xa0b 　 c\x00d",
        "😀" * 70,
        "ab " * 900,
        "x" * 5000,
    ]
    texts += [
        generate_text(1, 80),
        generate_text(1, 80),
        generate_text(1, 80).upper(),
        f"{generate_text(2, 60)}\n{generate_text(1, 80)}",
        generate_text(3, 45_000),
    ]
    rows = list(enumerate(texts, -2))
    return rows + [
        (None, generate_text(4, 70)),
        (None, generate_text(1, 80)),
        (None, None),
        (3, generate_text(5, 70)),
        *[(99, generate_text(6, 70))] * 3,
    ]


def add_conflicting_columns(df):
    """Add columns to ``df`` whose names could collide with those an operator uses."""
    return df.selectExpr(
        "*",
        *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS],
        "map(1, 2) AS `odd.name`",
    )


def create_documents_df(spark, rows):
    return add_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))


def read_table_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(
        pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    )


def query_expected_rows(folder: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()


@cache
def library_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@cache
def library_ids(text: str | None, end_id: int) -> list[int]:
    return [
        *library_tokenizer().encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def find_connected_components(node_count: int, edges) -> list[int]:
    """Return the smallest node index in each node's connected component, using union-find."""
    parent = list(range(node_count))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(node_count)]


def get_component_min_keys(keys, edges) -> list:
    """Return the smallest non-null key in each node's connected component."""
    roots = find_connected_components(len(keys), edges)
    min_keys = {}
    for key, root in zip(keys, roots):
        if key is not None:
            min_keys[root] = min(key, min_keys.get(root, key))
    return [min_keys.get(root) for root in roots]
