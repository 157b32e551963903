"""Tests for the generic relational operators on synthetic data."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_first, expr

from lakeway import workspace
from lakeway.operators.compare import compare_results
from lakeway.operators.numbering import number_rows
from lakeway.operators.relational import first_per_key, not_in_per_group
from lakeway.sources.catalog import create_isolated_session
from tests.helpers import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize("partitions", [1, 7, 300])
def test_row_numbers_do_not_depend_on_partitioning(spark, partitions):
    session = create_isolated_session(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    df = session.range(200).selectExpr("id", "if(id < 100, NULL, id % 3) AS hot")
    numbered = number_rows(df, [desc_nulls_first("hot"), "id"], "position", first=5)
    expected_order = sorted(
        range(200), key=lambda key: (-3 if key < 100 else -(key % 3), key)
    )
    assert [(row.position, row.id) for row in numbered.frame.collect()] == list(
        enumerate(expected_order, 5)
    )


def test_number_rows_handles_empty_input(spark):
    assert number_rows(
        spark.range(5).filter("id > 9"), ["id"], "position"
    ).frame.isEmpty()


def test_not_in_returns_no_rows_for_group_containing_null(spark):
    candidates_df = spark.createDataFrame([(1,), (2,), (None,)], "key int")
    members = [
        ("plain", 2),
        ("plain", 2),
        ("plain", 9),
        ("unsure", 2),
        ("unsure", None),
        (None, 1),
        ("other", 7),
    ]
    members = spark.createDataFrame(members, "kind string, member int")
    unmatched_df = not_in_per_group(candidates_df, "key", members, "kind", "member")
    assert_rows_equal(unmatched_df, [("plain", 1), ("other", 1), ("other", 2)])
    assert not_in_per_group(
        candidates_df, "key", members.filter("kind = 'unsure'"), "kind", "member"
    ).isEmpty()


def test_first_per_key_sorts_nulls_last(spark):
    rows = [(1, None, "a"), (1, 5, "b"), (1, 7, "c"), (None, None, "d")]
    df = spark.createDataFrame(rows, "k int, at int, v string")
    assert_rows_equal(
        first_per_key(df, ["k"], ["at"]), [(1, 5, "b"), (None, None, "d")]
    )


def test_comparison_counts_duplicates_and_is_null_safe(spark):
    def create_df(*values):
        return spark.createDataFrame([(value,) for value in values], "value double")

    left = {
        "nulls": create_df(1.0, None),
        "copies": create_df(1.0, 1.0, 2.0),
        "empty": create_df(),
        "lost": create_df(None),
    }
    right = {
        "nulls": create_df(None, 1.0),
        "copies": create_df(1.0, 2.0, 2.0),
        "empty": create_df(),
        "lost": create_df(),
    }
    expected = [
        ("nulls", 2, 2, True),
        ("copies", 3, 3, False),
        ("empty", 0, 0, True),
        ("lost", 1, 0, False),
    ]
    assert_rows_equal(compare_results(left, right), expected)


def test_comparison_tolerates_only_floating_point_rounding(spark):
    def create_df(*rows):
        return spark.createDataFrame(rows, "key string, value double")

    cases = {
        "rounded": (
            create_df(("a", 0.3), ("a", 2.0), ("b", None)),
            create_df(("a", 2.0), ("a", 0.1 + 0.2), ("b", None)),
            True,
        ),
        "too far": (create_df(("a", 1.0)), create_df(("a", 1.00000001)), False),
        "other key": (create_df(("a", 0.3)), create_df(("b", 0.1 + 0.2)), False),
        "null": (create_df(("a", 0.0)), create_df(("a", None)), False),
        "infinite": (create_df(("a", 1.0)), create_df(("a", float("inf"))), False),
    }
    left, right, expected = (
        {name: case[i] for name, case in cases.items()} for i in range(3)
    )
    assert_rows_equal(
        compare_results(left, right).select("name", "same_rows"), expected.items()
    )


def test_checkpoint_is_broadcast_only_below_size_limit(spark, monkeypatch):
    session = create_isolated_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", 5_000)
    small_checkpoint = workspace.checkpoint(
        session.range(10).withColumn("notes", expr("array('x')"))
    )
    large_checkpoint = workspace.checkpoint(
        session.range(10).withColumn("notes", expr("array(repeat('x', 1000))"))
    )
    assert "Broadcast" in get_physical_plan(
        session.range(100).join(small_checkpoint.lookup, "id")
    )
    assert "Broadcast" not in get_physical_plan(
        session.range(100).join(large_checkpoint.lookup, "id")
    )


def test_scratch_tables_are_written_to_shared_folder(spark):
    scratch = workspace.write_scratch(spark.range(4), total=F.sum("id"))
    assert (scratch.rows, scratch.metrics) == (4, {"total": 6})
    assert all(
        workspace.shared_folder(spark).removeprefix("file:") in path
        for path in scratch.frame.inputFiles()
    )


def test_checkpoint_dir_is_required_except_in_local_mode():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(session)
    session.sparkContext.master = "local[2]"
    checkpoint_dir = workspace.shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
