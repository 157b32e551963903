import os

import pytest

from lakeway import cli
from tests import brute_force as brute
from tests.helpers import assert_rows_equal


def test_run_accepts_query_parameters_and_does_not_overwrite_output(
    spark, data_dir, tmp_path
):
    command = [
        "run",
        "top_unshipped_orders",
        data_dir,
        "--set",
        "top=3",
        "--set",
        "day=1996-01-31",
    ]
    command += ["--output", str(tmp_path / "out")]
    cli.main(command)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli.main(command)


def test_run_sql_resolves_road_functions_and_tables_from_relative_path(spark, data_dir):
    statement = "SELECT count(*), max(road_speed_kmph(10, 'mph', '')) FROM orders;"
    result = cli.run_sql(spark, os.path.relpath(data_dir), statement)
    assert_rows_equal(result, [(len(brute.table(data_dir, "lake_orders")), 16.0934)])
