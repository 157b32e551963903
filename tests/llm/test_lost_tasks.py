"""Tests that operators that assign row numbers or write their own files are idempotent under task retries."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from lakeway.llm import queries
from lakeway.session import build_session


def results(spark, data_dir, folder):
    dfs = (
        queries.packed_pieces(spark, data_dir),
        queries.stored_token_ids(spark, data_dir, str(folder)),
        queries.near_duplicates(spark, data_dir),
    )
    return [sorted(map(tuple, df.collect())) for df in dfs]


def results_with_lost_tasks(data_dir, folder):
    """Run the queries with retries enabled, failing each Arrow task's first attempt after it completes its work."""
    original_map_in_arrow = DataFrame.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("planned loss of a task")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    DataFrame.mapInArrow = flaky_map_in_arrow
    spark_conf = {
        "spark.master": "local[4, 2]",
        "spark.sql.shuffle.partitions": "4",
        "spark.log.level": "OFF",
    }
    with build_session("lakeway-lost-tasks", spark_conf) as spark:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        return results(spark, data_dir, folder)


def test_task_retries_do_not_change_results(spark, data_dir, tmp_path):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retried_results = pool.submit(
            results_with_lost_tasks, data_dir, tmp_path / "retried"
        ).result()
    assert retried_results == results(spark, data_dir, tmp_path / "undisturbed")
    committed_file_count = spark.read.parquet(f"{tmp_path}/retried/manifest").count()
    assert (
        len(list((tmp_path / "retried").glob("*.arrows")))
        == 2 * committed_file_count
        > 2
    )
