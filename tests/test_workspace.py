"""Tests for scratch storage and repartitioning."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lakeway import workspace
from lakeway.parallel import repartition_small_scan
from lakeway.sources.catalog import create_isolated_session
from tests.helpers import get_physical_plan


def test_releasing_scratch_removes_only_its_own_directory(spark):
    released, retained = (
        workspace.write_scratch(spark.range(3), total=F.sum("id")) for _ in range(2)
    )
    released_dir = Path(urlsplit(released.frame.inputFiles()[0]).path).parent
    released.release()
    assert not released_dir.exists() and (
        retained.frame.count(),
        retained.rows,
        retained.metrics,
    ) == (3, 3, {"total": 3})


def test_relative_local_paths_are_rejected_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    assert (
        workspace.resolve_hadoop_path(spark, "/mounted/lake")[1].toString()
        == "file:/mounted/lake"
    )
    with pytest.raises(ValueError, match="this machine only"):
        workspace.resolve_hadoop_path(spark, "lake")


def test_metrics_are_recomputed_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(workspace, "OBSERVATION_WAIT_SECONDS", 0.05)
    observation = Observation()
    metric_exprs = [F.sum("id").alias("total")]
    spark.range(4).observe(observation, *metric_exprs)
    assert workspace.get_observed_metrics(
        observation, spark.range(4), metric_exprs
    ) == {"total": 6}


def test_repartition_small_scan_never_reduces_parallelism(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    session = create_isolated_session(spark)
    spark.range(0, 2000 * parallelism, numPartitions=1).write.parquet(
        str(tmp_path / "one")
    )
    assert (
        repartition_small_scan(
            session.read.parquet(str(tmp_path / "one")), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    many_splits_df = session.read.parquet(str(tmp_path / "one"))
    assert "Exchange" not in get_physical_plan(
        repartition_small_scan(many_splits_df, "id")
    )


def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(workspace, "BROADCAST_LIMIT_BYTES", 0)
    session = create_isolated_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS id", "rand(1) value"
    )
    joined_df = skewed_df.join(
        workspace.write_scratch(session.range(1000)).lookup, "id"
    ).selectExpr("count(1)", "sum(value)")
    assert joined_df.collect()[0][0] == 90_000 and "skew=true" in get_physical_plan(
        joined_df
    )
