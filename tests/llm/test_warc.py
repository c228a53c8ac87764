"""Test round-tripping pages through WARC archives. All pages, URLs and corrupt archives are synthetic."""

import gzip
import hashlib
import json
import zlib

import pytest

from playledger.llm import jobs
from playledger.llm.statements import ARCHIVED_PAGES_SQL
from playledger.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from tests.llm.corpora import (
    generate_text,
    query_expected_rows,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        content = decompressor.unused_data


def make_resource_record(resource_id, payload):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n file:///{resource_id}\r\nContent-Length: {len(payload)}"
    return header.encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def round_trip_warc(spark, folder, rows, **options):
    write_archives(
        add_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows)),
        f"{folder}/whole streams",
        **options,
    )
    assert (
        normalise_archives(spark, f"{folder}/whole streams", f"{folder}/100% split")
        .filter("error != ''")
        .isEmpty()
    )
    return read_records(spark, f"{folder}/100% split")


def test_warc_round_trip_matches_sql(spark, sample_data):
    assert_rows_equal(
        jobs.warc_round_trip(spark, sample_data),
        query_expected_rows(sample_data, ARCHIVED_PAGES_SQL),
    )


def test_handles_edge_case_pages_and_heavily_duplicated_payload(
    spark, both_sizes, tmp_path
):
    large_html = "é" * 500
    small_html = "x" * 999
    forged_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    responses = [
        (1, None),
        (2, ""),
        (3, small_html),
        (4, small_html),
        (5, forged_header),
        (-6, generate_text(1, 400_000)),
        (None, large_html + "!"),
    ]
    responses += [(100, large_html)] * 2
    revisits = [(key, large_html) for key in [None, 10, *range(10, 50)]]
    urls = [None, "", "http://a.example/x y\r\nWARC-Type: revisit", "http://ü.example/"]
    rows = [
        (key, urls[i % 4], html) for i, (key, html) in enumerate(responses + revisits)
    ]
    records_df = round_trip_warc(spark, tmp_path, rows, archive_bytes=3_000)

    def get_page_metadata(key, html):
        payload = (html or "").encode()
        return key, len(payload), hashlib.sha1(payload).hexdigest()

    expected = [
        (*get_page_metadata(*page), "response", None, (page[1] or "").encode())
        for page in responses
    ]
    expected += [(*get_page_metadata(*page), "revisit", 100, None) for page in revisits]
    assert_rows_equal(records_df.select(*records_df.columns[:5], "payload"), expected)
    escaped_url = "http://a.example/x%20y%0D%0AWARC-Type:%20revisit"
    assert_rows_equal(
        records_df.select("url").distinct(),
        [("about:blank",), (escaped_url,), (urls[3],)],
    )
    assert all(
        len(list(iter_gzip_members(file.read_bytes()))) == 1
        for file in tmp_path.glob("whole streams/*.gz")
    )


def test_normalises_external_archives_to_indexed_members_and_recovers_records_before_corruption(
    spark, tmp_path
):
    records = [
        make_resource_record(i, generate_text(i, 150_000 * i).encode())
        for i in range(3)
    ]
    warc_bytes = b"".join(records)
    source_dir = tmp_path / "source"
    target_dir = tmp_path / "target"
    source_dir.mkdir()
    valid_archives = [
        gzip.compress(warc_bytes, 1),
        gzip.compress(warc_bytes[:200]) + gzip.compress(warc_bytes[200:], 1),
    ]
    for i, content in enumerate(
        [*valid_archives, valid_archives[0][:-5_000], b"no gzip at all"]
    ):
        (source_dir / f"{i}.warc.gz").write_bytes(content)

    report = collect_sorted_rows(
        normalise_archives(spark, str(source_dir), str(target_dir))
    )
    assert [(count, bool(error)) for _, _, count, error in report] == [
        (3, False),
        (3, False),
        (2, True),
        (0, True),
    ]
    for _, name, count, _ in report:
        content = (target_dir / name).read_bytes()
        index = map(json.loads, (target_dir / f"{name}.idx").read_text().splitlines())
        assert [
            gzip.decompress(content[entry["offset"] :][: entry["length"]])
            for entry in index
        ] == records[:count]
    assert list(iter_gzip_members((target_dir / report[1][1]).read_bytes())) == records

    filtered_df = read_records(
        spark,
        str(target_dir),
        read_index(spark, str(target_dir)).filter("url = 'file:///1'"),
    )
    assert_rows_equal(
        filtered_df.select("record_type", "payload"),
        [("resource", generate_text(1, 150_000).encode())] * 3,
    )


def test_handles_empty_input(spark, tmp_path):
    assert round_trip_warc(spark, tmp_path, []).isEmpty()


def test_read_records_rejects_incomplete_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_records(spark, str(tmp_path))
