"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from functools import cache
from pathlib import Path

import duckdb

CITY_BBOX = (-123.45466, -123.28350, 48.39195, 48.52226)
WORLD_BBOX = (-180, 180, -90, 90)
DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


@cache
def duckdb_over(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def close(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def assert_rows_equal(actual, expected, ordered=False, tolerance=1e-11):
    """Assert that ``actual`` (a DataFrame or list of rows) equals ``expected``, comparing floats with a tolerance."""
    actual = [
        tuple(row)
        for row in (actual.collect() if hasattr(actual, "collect") else actual)
    ]
    expected = [tuple(row) for row in expected]
    if not ordered:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            close(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df, sql, data_dir, ordered=False):
    """Assert that ``df`` has the same column names, types and rows as the DuckDB result of ``sql``."""
    relation = duckdb_over(data_dir).sql(sql)
    types = [
        DUCKDB_TO_SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in relation.types
    ]
    assert df.dtypes == list(
        zip(relation.columns, types)
    ), f"{df.dtypes} {relation.columns} {types}"
    assert_rows_equal(df, relation.fetchall(), ordered)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def parse_wkt_points(wkt):
    pairs = wkt.removeprefix("LINESTRING(").removesuffix(")").split(",")
    return [tuple(map(float, pair.split())) for pair in pairs]
