"""Tests for licence detection on phrasings not seen in training. All names and notices are synthetic."""

import pytest

from lossrank.llm.licences import LicenceModel
from lossrank.sources.tables import read_table
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import physical_plan

NOTICES = {
    "Our widget library is released under the MIT license, see the file COPYING.": "MIT",
    "Copyright 2020 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "# This tool is distributed under the GNU Lesser General\n# Public License, version 2.1.": "LGPL",
    "The code is available under the GNU General Public License (version 2 or later).": "GPL",
    "Photo by A. Person, licensed under CC BY-SA 3.0": "CC-BY-SA",
    "The text is available under CC BY 4.0": "CC-BY",
    generate_text(1, 300).replace("\n", " ")
    + " Licensed under the Apache License, Version 2.0.": "Apache",
    "My license expired, so I walked to MIT.": "unknown",
    "The general public may not use this road.": "unknown",
    "Licensed under the Example Community Terms, edition nine.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return LicenceModel.train(read_table(spark, data_dir, "documents"))


def test_classifies_unseen_phrasings_and_hard_negatives(spark, model):
    result = model.scan(documents(spark, NOTICES))
    assert [row.licence for row in sorted(result.collect())] == list(NOTICES.values())
    assert not any(
        operator in physical_plan(result)
        for operator in ("Exchange", "Python", "Arrow")
    )


def test_locates_every_notice_in_long_document(spark, model):
    text = f"Released under the MIT License.\n{generate_text(1, 12_000)}\nAll rights reserved.\nAll rights reserved."
    [row] = model.scan(documents(spark, [text])).collect()
    assert row.licences == ["MIT", "proprietary"]
    assert [(finding.paragraph, finding.confirmed) for finding in row.findings] == [
        (0, True),
        (1001, True),
        (1002, True),
    ]
    assert all(0.5 < finding.probability <= 1 for finding in row.findings)


def test_detects_licences_in_sample_documents(spark, data_dir, model):
    phrases = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT License",
        "proprietary": "All rights",
    }
    docs = read_table(spark, data_dir, "documents")
    for row in model.scan(docs).join(docs, "doc_id").collect():
        assert row.licences == [
            family for family, phrase in phrases.items() if phrase in row.text
        ]


def test_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    empty_df = documents(spark, [])
    actual = LicenceModel.train(docs).scan(docs).drop("doc_id").collect()
    assert actual == [("unknown", [], [])] * len(make_edge_case_rows())
    assert LicenceModel.train(empty_df).scan(empty_df).collect() == []
