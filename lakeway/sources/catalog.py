"""Catalog helpers for namespaces and managed tables.

Tables are replaced through the catalog, which only deletes the files of managed tables. The files of
external tables are never modified.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from lakeway.parallel import run_concurrently
from lakeway.sources.layout import DEFAULT_LAYOUT, Layout
from lakeway.workspace import (
    resolve_hadoop_path,
    get_observed_metrics,
    scratch_root,
    unique_name,
)


def quote_identifier(name: str) -> str:
    """Backtick-quote each part of a dotted table or namespace name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for DDL clauses that cannot be parameterised."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve a path against the default file system, as Spark's readers do. The catalog would use the namespace."""
    return resolve_hadoop_path(spark, path)[1].toString()


def create_namespace(
    spark: SparkSession, namespace: str, parent_folder: str | None = None
) -> None:
    """Create ``namespace`` if it does not exist, in a new folder under ``parent_folder`` or the warehouse.

    The location is always unique, so dropping the namespace cannot delete unrelated files.
    """
    parent = str(parent_folder or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    location = quote_literal(
        qualify_path(spark, f"{parent}/{unique_name(namespace)}.db")
    )
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)} LOCATION {location}"
    )


def replace_namespace(
    spark: SparkSession, namespace: str, parent_folder: str | None = None
) -> None:
    """Drop ``namespace`` and its contents, then recreate it empty."""
    spark.sql(f"DROP NAMESPACE IF EXISTS {quote_identifier(namespace)} CASCADE")
    create_namespace(spark, namespace, parent_folder)


def create_scratch_namespace(spark: SparkSession, label: str) -> str:
    """Create a uniquely named namespace in the shared scratch folder and return its name."""
    namespace = unique_name(label)
    create_namespace(spark, namespace, scratch_root(spark))
    return namespace


def create_isolated_session(
    spark: SparkSession, namespace: str | None = None
) -> SparkSession:
    """Create a session with the same catalog, cache and settings, but its own current namespace.

    It does not inherit the temporary views of ``spark``, which would shadow tables of the same name.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    if namespace:
        session.catalog.setCurrentDatabase(namespace)
    return session


def bind_to_session(spark: SparkSession, frame: DataFrame) -> DataFrame:
    """Rebind a batch or streaming DataFrame to ``spark``, to use its settings and register temporary views there."""
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(
            spark._jsparkSession, frame._jdf.queryExecution().analyzed()
        ),
        spark,
    )


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop ``table`` if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_identifier(table)}")


def create_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    layout: Layout = DEFAULT_LAYOUT,
    file_format: str = "parquet",
) -> None:
    """Create an empty table, replacing any existing one."""
    drop_table(spark, table)
    columns_ddl = schema.toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE {quote_identifier(table)} ({columns_ddl}) USING {file_format} {layout.clause}"
    )


def append(frame: DataFrame, table: str, layout: Layout = DEFAULT_LAYOUT) -> int:
    """Append rows to a table, matching columns by name, and return the row count observed during the write."""
    columns = frame.sparkSession.table(table).columns
    if sorted(columns) != sorted(frame.columns):
        raise ValueError(f"{table} has the columns {columns}, not {frame.columns}.")
    observation = Observation()
    count_expr = count("*").alias("rows")
    output_df = layout.arrange(frame).select(*(f"`{name}`" for name in columns))
    output_df.observe(observation, count_expr).write.insertInto(table)
    return get_observed_metrics(observation, frame, [count_expr])["rows"]


def replace_table(
    frame: DataFrame,
    table: str,
    layout: Layout = DEFAULT_LAYOUT,
    file_format: str = "parquet",
) -> int:
    """Create or replace ``table`` from ``frame`` and return the number of rows written.

    Rows are written to a staging table, which is renamed to ``table`` only after the write completes. A failed
    write or swap therefore preserves the existing data, and ``frame`` may read from the table it replaces.
    """
    spark = frame.sparkSession
    staging = unique_name(f"{table}_staging")
    create_table(spark, staging, frame.schema, layout, file_format)
    try:
        rows_written = append(frame, staging, layout)
        _promote_staging_table(spark, staging, table)
    except BaseException:
        drop_table(spark, staging)
        raise
    return rows_written


def rename_table(spark: SparkSession, table: str, new_name: str) -> None:
    """Rename ``table`` within its namespace."""
    spark.sql(
        f"ALTER TABLE {quote_identifier(table)} RENAME TO {quote_identifier(new_name)}"
    )


def _promote_staging_table(spark: SparkSession, staging: str, table: str) -> None:
    """Rename ``staging`` to ``table``, keeping the old table as a backup until the end so a crash loses no data."""
    backup = unique_name(f"{table}_retired")
    table_exists = spark.catalog.tableExists(quote_identifier(table))
    if table_exists:
        rename_table(spark, table, backup)
    try:
        rename_table(spark, staging, table)
    except BaseException:
        if table_exists:
            rename_table(spark, backup, table)
        raise
    drop_table(spark, backup)


def cache_on_disk(spark: SparkSession, tables: Iterable[str]) -> None:
    """Eagerly cache tables on the executors' local disks. Subsequent reads by table name use the cache.

    If an executor is lost, its cached blocks are recomputed from the source.
    """

    def cache_table(table: str) -> None:
        spark.catalog.uncacheTable(table)
        spark.catalog.cacheTable(table, StorageLevel.DISK_ONLY)
        spark.table(table).count()

    run_concurrently(spark, [partial(cache_table, table) for table in tables])
