"""Command-line interface to list or run the built-in queries, or run SQL against a data directory or namespace."""

from __future__ import annotations

import argparse
import ast
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lakeway import plans
from lakeway.functions.registry import register_road_rules
from lakeway.session import build_session
from lakeway.sources.catalog import create_isolated_session
from lakeway.sources.datasets import publish_parquet
from lakeway.sources.files import data_files
from lakeway.sources.statements import read_statements, run_statements
from lakeway.sources.tables import MAP_TABLES, table_pattern, trade_patterns
from lakeway.workspace import scratch_root, unique_name


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``lakeway.plans`` that take ``(spark, data_dir, ...)``, keyed by name."""
    modules = (
        importlib.import_module(info.name)
        for info in pkgutil.walk_packages(plans.__path__, "lakeway.plans.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement with the tables in ``data_dir`` and the road rule functions registered."""
    patterns = trade_patterns(data_dir) | {
        name: table_pattern(data_dir, name) for name in (*MAP_TABLES, "trip_requests")
    }
    existing_tables = {
        name: pattern
        for name, pattern in patterns.items()
        if data_files(spark, pattern).inputFiles()
    }
    namespace = unique_name("lake")
    publish_parquet(spark, namespace, existing_tables, scratch_root(spark))
    session = create_isolated_session(spark, namespace)
    register_road_rules(session)
    return session.sql(statement)


def _parameter(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _build_parser(query_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakeway", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")
    run_parser = subparsers.add_parser("run", help="run a ready-made query")
    run_parser.add_argument("query", choices=query_names, metavar="query")
    run_parser.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query, as a Python literal or as text",
    )
    sql_parser = subparsers.add_parser(
        "sql", help="run one Spark SQL statement from a file"
    )
    sql_parser.add_argument("file", type=Path)
    store_parser = subparsers.add_parser(
        "store", help="run SQL files on an existing namespace and store each result"
    )
    store_parser.add_argument("namespace", help="where unqualified table names resolve")
    store_parser.add_argument(
        "results", help="the namespace that gets one table per file"
    )
    store_parser.add_argument("files", nargs="+", help="files or wildcard patterns")
    for subparser in (run_parser, sql_parser):
        subparser.add_argument("data_dir", help="the folder of source tables")
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet; without it, rows are shown",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, defaulting to the process's command-line arguments."""
    queries = discover_queries()
    args = _build_parser(list(queries)).parse_args(argv)
    if args.command == "list":
        for name, query in queries.items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(message)s")
    logging.getLogger("lakeway").setLevel(logging.INFO)
    spark = build_session()
    if args.command == "store":
        statements = read_statements(spark, *args.files)
        for name, row_count in run_statements(
            spark, args.namespace, statements, args.results
        ).items():
            print(f"{args.results}.{name}: {row_count} rows")
        return
    if args.command == "run":
        result_df = queries[args.query](spark, args.data_dir, **dict(args.set))
    else:
        result_df = run_sql(spark, args.data_dir, args.file.read_text(encoding="utf-8"))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)
