"""Tests for the license scan on phrasings not seen in training. The notices and copyright holders are fictional."""

import re

import pytest

from playledger.llm import jobs
from playledger.llm.licenses import scan_licenses, train_license_model
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    read_table_rows,
)
from tests.support import assert_rows_equal, get_physical_plan

UNSEEN_LICENSE_TEXTS = {
    "Widgets is published under the terms of the MIT licence, see the file COPYING.": "MIT",
    "Copyright 2031 Example Ltd.\nPermission is hereby granted, free of charge, to any person obtaining a\n"
    "copy of this software and associated documentation files (the Software), to deal in it.": "MIT",
    '# Licensed to you under the Apache License, Version 2.0 (the\n# "License"); you may not use this file': "Apache",
    "You may share it under the terms of the GNU General Public License as published by the foundation.": "GPL",
    "This library comes under the GNU Lesser General Public License, version 2.1 or later.": "LGPL",
    "Our server is offered under the GNU Affero General Public License v3.": "AGPL",
    "Copyright 2031 Example. All rights reserved. Its use is governed by a BSD-style license.": "BSD",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
    "Photo by A. Person, shared under CC BY 2.0.": "CC-BY",
    "All articles are provided under CC BY-SA 3.0 unless noted.": "CC-BY-SA",
    "The slides may be reused under CC BY-NC-ND 3.0.": "CC-BY-NC",
    "I hereby declare this map released into the public domain.": "public-domain",
    "(c) 2031 Example Press. ALL RIGHTS RESERVED.": "proprietary",
    "Made available under the Example Community License.": "unknown",
    "You need a fishing license for this lake.": "unknown",
    "MIT and Apache are names that the general public knows.": "unknown",
    "Is the MIT License a good choice for a font?": "unknown",
}

SAMPLE_LICENSE_PHRASES = {
    "MIT License": "MIT",
    "Apache License": "Apache",
    "General Public License": "GPL",
    "CC BY-NC": "CC-BY-NC",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark, sample_data):
    return train_license_model(jobs.read_table(spark, sample_data, "documents"))


def test_job_detects_all_sample_notices_without_false_positives(spark, sample_data):
    expected = [
        (
            key,
            sorted(
                family
                for phrase, family in SAMPLE_LICENSE_PHRASES.items()
                if phrase in text
            ),
        )
        for key, text in read_table_rows(sample_data, "documents", "doc_id", "text")
    ]
    assert_rows_equal(
        jobs.license_scan(spark, sample_data).select("doc_id", "licenses"), expected
    )


def test_classifies_unseen_license_texts(spark, model):
    scanned = scan_licenses(
        create_documents_df(spark, enumerate(UNSEEN_LICENSE_TEXTS)), model
    )
    assert dict(scanned.select("text", "license").collect()) == UNSEEN_LICENSE_TEXTS


def test_scans_every_paragraph_of_long_text(spark, model):
    text = (
        "Released under the MIT License.\n"
        + "Nothing of note here.\n" * 20_000
        + "Licensed under the GNU GPL."
    )
    row = scan_licenses(create_documents_df(spark, [(1, text)]), model).first()
    assert [
        (finding.paragraph, finding.family, finding.similarity)
        for finding in row.findings
    ] == [
        (0, "MIT", 1),
        (20_001, "GPL", 1),
    ]
    assert (
        row.licenses == ["GPL", "MIT"]
        and 0.5 < row.probability <= 1
        and row["row"] == "extra"
    )


def test_prediction_without_matching_template_is_unconfirmed(spark, model):
    row = scan_licenses(
        create_documents_df(spark, [(1, "Released under MIT.")]), model
    ).first()
    assert row.license == "unknown" and [
        (finding.family, finding.confirmed) for finding in row.findings
    ] == [("MIT", False)]


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_documents()], ids=["no documents", "odd rows"]
)
def test_texts_without_notice_have_unknown_license(spark, rows):
    scanned = scan_licenses(
        create_documents_df(spark, rows),
        train_license_model(create_documents_df(spark, rows)),
    )
    expected = [(key, "unknown", None, []) for key, _ in rows]
    assert_rows_equal(
        scanned.select("doc_id", "license", "probability", "findings"), expected
    )


def test_scan_plan_has_no_python_udf_or_shuffle(spark, model):
    assert not re.search(
        "Exchange|Python|Arrow",
        get_physical_plan(
            scan_licenses(spark.range(3).selectExpr("'' AS text"), model)
        ),
    )
