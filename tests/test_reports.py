"""Tests that check every query with a matching ``_SQL`` constant against DuckDB."""

import base64
import json

import numpy as np
import pytest

from lakeway.plans import lake, streams
from lakeway.plans.reports import lines, map_content, orders, partners
from tests import brute_force as brute
from tests.helpers import assert_matches_sql

CASES = {
    name: (getattr(module, name), sql)
    for module in (lines, map_content, orders, partners, lake, streams)
    for constant, sql in vars(module).items()
    if constant.endswith("_SQL")
    and not (name := constant.removesuffix("_SQL").lower()).startswith("_")
}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_reference_sql(spark, data_dir, name):
    query, sql = CASES[name]
    ordered = name in ("ranked_orders", "order_page", "dearest_orders")
    assert_matches_sql(query(spark, data_dir), sql, data_dir, ordered)


def assert_same_document(actual, expected):
    if isinstance(expected, dict):
        assert list(actual) == list(expected)
        actual = list(actual.values())
        expected = list(expected.values())
    if isinstance(expected, list):
        for pair in zip(actual, expected, strict=True):
            assert_same_document(*pair)
    elif isinstance(expected, bytes):
        assert base64.b64decode(actual) == expected
    elif isinstance(expected, float):
        assert repr(expected) in (repr(float(actual)), repr(float(np.float32(actual))))
    else:
        assert actual == expected


def test_segments_round_trip_through_json(spark, data_dir):
    json_by_id = dict(map_content.segments_as_json(spark, data_dir).collect())
    for segment in brute.table(data_dir, "map_segments"):
        assert_same_document(json.loads(json_by_id.pop(segment["id"])), segment)
    assert not json_by_id


@pytest.mark.parametrize("limit, offset", [(1, 100), (3, 0), (1, 10**6)])
def test_preview_paginates_complete_rows(spark, data_dir, limit, offset):
    rows = sorted(lake.preview_map_tables(spark, data_dir, limit, offset).collect())
    expected = [
        (table_name, source_row)
        for table_name in ("map_connectors", "map_places", "map_segments")
        for source_row in sorted(
            brute.table(data_dir, table_name), key=lambda row: row["id"]
        )[offset : offset + limit]
    ]
    for row, (table_name, source_row) in zip(rows, expected, strict=True):
        assert (row.table_name, row.id) == (
            table_name,
            source_row["id"],
        ) and "\n  " in row.row_json
        assert_same_document(json.loads(row.row_json), source_row)
