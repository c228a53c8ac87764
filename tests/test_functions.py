"""Tests for column functions on handwritten inputs. The malformed documents and pages are synthetic."""

import json

import pytest
from pyspark.sql.functions import array, col, lit

from playledger.functions import figures, markup, payloads, times
from playledger.functions.strict_json import (
    cast_to_schema,
    is_object,
    parse_object,
    quote_numbers,
    to_untyped_schema,
)
from playledger.schemas import struct_of
from tests.odd_rows import PROFILE_URL_PREFIX, member_block
from tests.support import timestamp_at_hour, create_df


def apply_column_function(spark, function, inputs, datatype="STRING"):
    df = create_df(spark, f"value {datatype}", [(value,) for value in inputs])
    return dict(
        zip(
            inputs,
            df.select(function(col("value"))).toArrow()[0].to_pylist(),
            strict=True,
        )
    )


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            figures.digits_or_zero,
            {
                "042": 42,
                "": 0,
                "41.5": 0,
                "-5": 0,
                "7\n": 0,
                "１２": 0,
                "9" * 20: None,
                None: None,
            },
        ),
        (
            figures.to_integer,
            {"+7": 7, "-5": -5, " 7": None, "7.0": None, "2147483648": None},
        ),
        (
            figures.parse_percent,
            {
                " 12.50%": 12.5,
                "%7%": 7.0,
                "1e2": None,
                "1.": None,
                "\t5": None,
                "NaN": None,
            },
        ),
        (
            figures.parse_term,
            {" 36 months": 36, "60": 60, "36 Months": None, "36months": None},
        ),
        (
            lambda text: figures.zero_if_contains(text, "RENT"),
            {"PARENT": "0", "rent": "rent", None: None},
        ),
        (
            figures.grade_or_unknown,
            {"G": "G", "H": "unknown", "AB": "unknown", None: "unknown"},
        ),
        (payloads.ascii_only, {"añ☺😀b": "ab", "\\u00f1": "\\u00f1", None: None}),
        (
            payloads.flatten_payload,
            {" " * n: " " * -(-n // 4) for n in range(14)} | {"a \n \rb": "a \rb"},
        ),
        (
            lambda text: payloads.flatten_payload(text, squeeze=False),
            {"a \r\n  b": "a   b"},
        ),
    ],
)
def test_text_parsers(spark, function, cases):
    assert apply_column_function(spark, function, cases) == cases


def test_derived_numeric_columns(spark):
    assert apply_column_function(
        spark, figures.round_score, [1.0005, -0.0625], "DOUBLE"
    ) == {1.0005: 1.001, -0.0625: -0.063}
    assert apply_column_function(
        spark, lambda rate: figures.funded_amount(rate, lit(9000)), [80], "INT"
    ) == {80: 7200}
    indicators = apply_column_function(
        spark, lambda term: array(*figures.term_indicators(term)), [36, 48, 60], "INT"
    )
    assert indicators == {36: [1, 0], 48: [0, 1], 60: [0, 1]}


def test_scoring_request_encoding_and_response_decoding(spark):
    request = (
        create_df(spark, "term INT, dti DOUBLE", [(36, 0.5)])
        .select(payloads.encode_request("term", "dti"))
        .first()
    )
    assert json.loads(request[0]) == {"term": 36, "dti": 0.5}
    response_cases = {
        '{"data": "0.072", "status": "success"}': {"data": 0.072, "status": "success"},
        '{"data": 1}': {"data": 1.0, "status": None},
        '{"data": "NaN"}': None,
        '{"status": "success"}': None,
        "busy": None,
    }
    assert (
        apply_column_function(spark, payloads.decode_response, response_cases)
        == response_cases
    )


def test_is_object_accepts_only_a_single_valid_json_object(spark):
    valid = [
        "{}",
        ' \t{"a": [1, {"b": null}]}\r\n',
        '{"a": 1, "a": 2}',
        '{"a": "\\u00f1"}',
        '{"items": 1e400}',
    ]
    invalid = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        "1",
        '"{}"',
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
    ]
    invalid += [
        '{"a": 01}',
        '{"a": "\n"}',
        "{} x",
        "{}{}",
        "{},{}",
        '{},{"a": 1}]}',
        "{} // note",
    ]
    invalid += ["\N{ZERO WIDTH SPACE}{}", "\N{BOM}{}"]
    assert apply_column_function(spark, is_object, valid + invalid) == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(invalid, False)


def test_type_mismatch_affects_only_its_own_field(spark):
    schema = struct_of("count BIGINT, games ARRAY<STRUCT<id: BIGINT>>, name STRING")
    cases = {
        '{"count": "many", "games": [{"id": 1}], "name": "x"}': {
            "count": None,
            "games": [{"id": 1}],
            "name": "x",
        },
        '{"games": {"id": 1}, "count": 2, "name": 5}': {
            "count": 2,
            "games": None,
            "name": "5",
        },
        '{"count": "many", "games": [': None,
        '{"name": "a", "name": "s\\"b", "games": "[{}]", "count": 1.5}': {
            "count": None,
            "games": None,
            "name": 's"b',
        },
        '{"count": true, "name": {"a": "b"}, "games": [7, {"id": 1, "id": 2}, {"id": "3"}]}': {
            "count": None,
            "games": [None, {"id": 2}, {"id": None}],
            "name": '{"a":"b"}',
        },
    }
    assert (
        apply_column_function(spark, lambda text: parse_object(text, schema), cases)
        == cases
    )


def test_cast_to_schema_coerces_quoted_integers_and_nulls_invalid_values(spark):
    schema = struct_of("age TINYINT, free BOOLEAN, name STRING")
    cases = {
        '{"age": "18", "free": true, "name": "x"}': {
            "age": 18,
            "free": True,
            "name": "x",
        },
        '{"age": 300, "free": "yes", "name": ["x"]}': {
            "age": None,
            "free": None,
            "name": None,
        },
    }
    assert (
        apply_column_function(
            spark,
            lambda text: cast_to_schema(
                parse_object(text, to_untyped_schema(schema)), schema
            ),
            cases,
        )
        == cases
    )


def test_quote_numbers_preserves_numeric_formatting(spark):
    cases = {
        '{"rate": 12.50, "other": 1.0}': '{"rate": "12.50", "other": 1.0}',
        '{"note": "\\"rate\\": 1"}': '{"note": "\\"rate\\": 1"}',
    }
    assert (
        apply_column_function(spark, lambda text: quote_numbers(text, ["rate"]), cases)
        == cases
    )


def test_extracts_active_member_links(spark):
    reordered_tag = f"""<DIV title="a > b"\n onclick="top.location.href='{PROFILE_URL_PREFIX}bo'" class='in-game'>"""
    cases = {
        member_block("ann")
        + member_block("cy", "in-game"): [
            f"{PROFILE_URL_PREFIX}ann",
            f"{PROFILE_URL_PREFIX}cy",
        ],
        reordered_tag
        + '<a href="near"><div><div><div><span><a rel="me" href="x?a&amp;b">': [
            "x?a&b"
        ],
        member_block("ann", link="") + member_block("cy"): [f"{PROFILE_URL_PREFIX}cy"],
        member_block("ann", "offline")
        + member_block("cy", "Online")
        + member_block("a-b"): [],
        member_block("7").replace("/id/", "/profiles/"): [],
        f"<!-- {member_block('ann')} --><script>{member_block('cy')}</script>": [],
        "<p>filler</p>" * 50_000 + member_block("ann"): [f"{PROFILE_URL_PREFIX}ann"],
        None: None,
    }
    assert (
        apply_column_function(
            spark,
            lambda page: markup.active_member_links(page, PROFILE_URL_PREFIX),
            cases,
        )
        == cases
    )


def test_extracts_profile_ids(spark):
    script_cases = {
        '"steamid": "1" "steamid":"x" "steamid":"2" "steamid":"3"': "2",
        "private": None,
    }
    assert apply_column_function(spark, markup.script_id, script_cases) == script_cases
    make_slot = (
        '<div class=" showcase_slot item_showcase_item " data-economy-item="{}">'.format
    )
    slot_cases = {
        make_slot("1/2/3") + make_slot("x/1/2/3/44/5"): "44",
        make_slot("1/2/3/4").replace("item ", "item big"): None,
    }
    assert apply_column_function(spark, markup.showcase_id, slot_cases) == slot_cases


def test_utc_buckets_ignore_session_time_zone(spark, as_if_large):
    instant = timestamp_at_hour(-0.5)
    assert apply_column_function(spark, times.utc_month, [instant], "TIMESTAMP") == {
        instant: "2023-12"
    }
    assert apply_column_function(spark, times.utc_date, [instant], "TIMESTAMP") == {
        instant: instant.date()
    }
    assert apply_column_function(
        spark, lambda ts: times.utc_floor(ts, times.DAY), [instant], "TIMESTAMP"
    ) == {instant: timestamp_at_hour(-24)}
