"""Tests for license detection, using synthetic notices based on the licenses' public wording."""

import pytest

from lakeway.llm import queries
from lakeway.llm.license_rules import RULES, SENTENCES
from lakeway.llm.licenses import scan_licenses
from tests import brute_force as brute
from tests.helpers import get_physical_plan
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, corpus, create_edge_case_corpus

BSD_HEADER = """ * Copyright (c) 2001 Nobody
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NON_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from\n * this software without permission.\n"
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to use it:\n\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_NOTICE_TEMPLATE = """# This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General
# Public License as published by the Free Software Foundation; either version {} of the License, or (at your option)
# any later version."""

EXPECTED_LICENSES_BY_NOTICE = {
    BSD_HEADER + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE: ["BSD-2-Clause"],
    BSD_HEADER
    + BSD_SOURCE_CLAUSE
    + BSD_BINARY_CLAUSE
    + BSD_NON_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    BSD_HEADER
    + BSD_BINARY_CLAUSE
    + BSD_SOURCE_CLAUSE: ["LicenseRef-all-rights-reserved"],
    MIT + MIT_NOTICE + WARRANTY_DISCLAIMER: ["MIT"],
    MIT + WARRANTY_DISCLAIMER: ["MIT-0"],
    GNU_NOTICE_TEMPLATE.format("", 2): ["GPL-2.0-or-later"],
    GNU_NOTICE_TEMPLATE.format("Lesser ", 2.1): ["LGPL-2.1-or-later"],
    GNU_NOTICE_TEMPLATE.format("Affero ", 3): ["AGPL-3.0-or-later"],
    "Distributed under GPLv3+.": ["GPL-3.0-or-later"],
    "// SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0-only"],
    "Released under the GPL.": ["LicenseRef-GPL"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "This file is subject to the terms of the Mozilla Public\nLicense, v. 2.0. Read it.": [
        "MPL-2.0"
    ],
    "LICENCED UNDER A Creative Commons Attribution-ShareAlike 3.0 Licence": [
        "CC-BY-SA-3.0"
    ],
    "Released under the MIT License. Prose. Licensed under CC BY-NC-SA 4.0.": [
        "CC-BY-NC-SA-4.0",
        "MIT",
    ],
    "Available under CC BY.": ["LicenseRef-CC-BY"],
    "Released under the MIT License. Released under the MIT License.": ["MIT"],
    f"{LONG_TEXT}\nLicensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "This text is not licensed under the MIT License.": [],
    "They compared the MIT License with a driving licence.": [],
    "Licensed under the Example Corporation License.": [],
}


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.text: row
        for row in scan_licenses(
            corpus(spark, list(enumerate(EXPECTED_LICENSES_BY_NOTICE)))
        ).collect()
    }


@pytest.mark.parametrize(
    "text", EXPECTED_LICENSES_BY_NOTICE, ids=range(len(EXPECTED_LICENSES_BY_NOTICE))
)
def test_detects_licenses_in_notice(scanned, text):
    assert scanned[text].licenses == EXPECTED_LICENSES_BY_NOTICE[text]
    assert scanned[text].license == next(iter(EXPECTED_LICENSES_BY_NOTICE[text]), None)


def test_reports_sentence_ids_and_license_category(scanned):
    row = scanned[BSD_HEADER + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE]
    assert row.sentence_ids == [
        "copyright",
        "all_rights_reserved",
        "bsd_permission",
        "bsd_source",
        "bsd_binary",
    ]
    assert row.license_category == "permissive"
    assert [
        scanned[text].license_category
        for text in list(EXPECTED_LICENSES_BY_NOTICE)[-2:]
    ] == ["none", "unknown"]


def test_rules_reference_only_known_sentences():
    assert {sentence for rule in RULES for sentence in rule.sentences} <= set(SENTENCES)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = scan_licenses(create_edge_case_corpus(spark)).collect()
    assert [row[:2] for row in rows] == EDGE_CASE_ROWS
    assert all(
        row[-4:] == (None, "none", [], []) and row.score == "extra" for row in rows
    )
    assert scan_licenses(corpus(spark, [])).isEmpty()


def test_document_licenses_query_matches_substring_search(spark, data_dir):
    license_by_notice = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "LicenseRef-all-rights-reserved",
    }
    expected = {
        row["doc_id"]: next(
            (
                license_id
                for notice, license_id in license_by_notice.items()
                if notice in (row["text"] or "")
            ),
            None,
        )
        for row in brute.table(data_dir, "documents")
    }
    licenses_df = queries.document_licenses(spark, data_dir)
    assert dict(licenses_df.select("doc_id", "license").collect()) == expected and any(
        expected.values()
    )
    assert "Exchange" not in get_physical_plan(
        licenses_df
    ) and "Python" not in get_physical_plan(licenses_df)
