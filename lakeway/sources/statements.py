"""Run user-supplied SQL against a namespace and save the results as tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from pathlib import PurePosixPath

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from lakeway.functions.registry import register_road_rules
from lakeway.parallel import run_concurrently
from lakeway.sources.catalog import (
    create_namespace,
    replace_table,
    create_isolated_session,
)


class StatementError(RuntimeError):
    """Raised when a statement fails to run or its result cannot be written."""


def read_statements(spark: SparkSession, *patterns: str) -> dict[str, str]:
    """Return the text of each matching file, keyed by file stem. Supports any file system Spark can read."""
    files = (
        spark.read.text(list(patterns), wholetext=True)
        .select("_metadata.file_name", "value")
        .collect()
    )
    statements = {PurePosixPath(name).stem: text for name, text in sorted(files)}
    if len(statements) < len(files):
        raise ValueError(
            "Two SQL files have the same name, so their results would replace each other."
        )
    return statements


def run_statements(
    spark: SparkSession,
    namespace: str,
    statements: Mapping[str, str],
    output_namespace: str,
) -> dict[str, int]:
    """Run each query unchanged against an existing ``namespace`` and return the row count written per query.

    Unqualified table names resolve in ``namespace``, whether it holds external files, Iceberg tables or a loaded copy.
    Each full result replaces the table of the same name in ``output_namespace``. A failed statement leaves its
    output table unchanged and raises ``StatementError`` once the others have finished.
    """
    if not spark.catalog.databaseExists(namespace):
        raise LookupError(f"There is no namespace {namespace}.")
    session = create_isolated_session(spark, namespace)
    register_road_rules(session)
    create_namespace(spark, output_namespace)

    def run_statement(name: str) -> int:
        try:
            row_count = replace_table(
                session.sql(statements[name]), f"{output_namespace}.{name}"
            )
        except (PySparkException, Py4JJavaError) as error:
            raise StatementError(
                f"The statement {name} failed on {namespace}: {error}"
            ) from error
        spark.catalog.refreshTable(f"{output_namespace}.{name}")
        return row_count

    return dict(
        zip(
            statements,
            run_concurrently(
                session, [partial(run_statement, name) for name in statements]
            ),
        )
    )
