"""List data lake files and query Parquet, CSV and JSON files in place."""

from __future__ import annotations

import re
import uuid
from itertools import takewhile

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace, struct, to_json, url_encode
from pyspark.sql.types import StructType

from lakeway.sources.catalog import qualify_path, drop_table, create_isolated_session
from lakeway.workspace import resolve_hadoop_path

# Reader options for a ``write_file_manifest`` folder. Its data files are stored elsewhere, so skip partition discovery.
PINNED_OPTIONS = {"recursiveFileLookup": "true"}

# Fixed values for the fields of a commit log entry other than path and size.
_LOG_ENTRY_CONSTANTS = {
    "isDir": False,
    "modificationTime": 0,
    "blockReplication": 1,
    "blockSize": 0,
    "action": "add",
}
_WILDCARD = re.compile(r"[*?\[\]{}\\]")


def escape_wildcards(path: str) -> str:
    """Escape glob characters so that ``path`` is matched literally."""
    return _WILDCARD.sub(r"\\\g<0>", path)


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return ``path`` and ``size_bytes`` for every file matching ``pattern``, including empty and hidden files.

    ``*`` does not match across ``/``, and matching folders are excluded. No files are opened.
    """
    fs, glob_path = resolve_hadoop_path(spark, pattern)
    matches = [status for status in fs.globStatus(glob_path) or [] if status.isFile()]
    paths = pa.array([status.getPath().toString() for status in matches], pa.string())
    sizes = pa.array([status.getLen() for status in matches], pa.int64())
    return spark.createDataFrame(pa.table({"path": paths, "size_bytes": sizes}))


def data_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return ``path`` and ``size_bytes`` for the files that a scan of ``pattern`` reads, listed in parallel.

    Matching folders are listed recursively. Empty files and files whose names start with ``_`` or ``.``
    are excluded.
    """
    try:
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(pattern)
        )
        return files_df.selectExpr("path", "length AS size_bytes")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).selectExpr("string(id) AS path", "id AS size_bytes")


def total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the data files matching ``pattern``."""
    return data_files(spark, pattern).agg(F.sum("size_bytes")).first()[0] or 0


def write_file_manifest(files_df: DataFrame, folder: str) -> str:
    """Write a manifest of the files in ``files_df`` to a new ``folder`` and return the folder path.

    The manifest uses the commit log format of Spark's streaming file sink. A reader with ``PINNED_OPTIONS``
    takes its file list from the manifest, so it skips file listing and never opens any other file.
    """
    uri = url_encode("path")
    for encoded, replacement in (
        ("+", "%20"),
        ("%2F", "/"),
        ("%3A", ":"),
        ("%40", "@"),
    ):
        uri = replace(uri, lit(encoded), lit(replacement))
    constants = (lit(value).alias(name) for name, value in _LOG_ENTRY_CONSTANTS.items())
    entry = struct(uri.alias("path"), col("size_bytes").alias("size"), *constants)
    header = files_df.sparkSession.range(0, 1, numPartitions=1).select(
        lit("v1").alias("line")
    )
    # The header sorts before every JSON object.
    lines = (
        header.union(files_df.select(to_json(entry)))
        .repartition(1)
        .sortWithinPartitions("line")
    )
    lines.write.text(f"{folder}/_spark_metadata", compression="none")

    fs, first_batch_path = resolve_hadoop_path(
        files_df.sparkSession, f"{folder}/_spark_metadata/0"
    )
    for status in fs.listStatus(first_batch_path.getParent()):
        if status.getPath().getName().startswith("part-") and not fs.rename(
            status.getPath(), first_batch_path
        ):
            raise OSError(f"Could not finish the file list in {folder}.")
    return folder


def _partition_options(pattern: str) -> dict[str, str]:
    """Return the parent of the first ``key=value`` segment as ``basePath``, so partition columns are preserved."""
    segments = pattern.split("/")
    base_segments = list(takewhile(lambda segment: "=" not in segment, segments))
    base_path = "/".join(base_segments)
    return (
        {"basePath": base_path}
        if len(base_segments) < len(segments) and not _WILDCARD.search(base_path)
        else {}
    )


def read_parquet(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the Parquet files matching ``pattern``, including Hive-style partition columns."""
    return spark.read.options(**_partition_options(pattern)).parquet(pattern)


def register(
    spark: SparkSession,
    table: str,
    pattern: str,
    file_format: str,
    schema: StructType | str | None,
    **options: str,
) -> DataFrame:
    """Register files as an external table, replacing any existing table. The schema is inferred if not given."""
    drop_table(spark, table)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    session = create_isolated_session(spark, spark.catalog.currentDatabase())
    # The catalog only tracks partitions directly under one location, so discover a glob's partitions at read time.
    session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
    pattern = qualify_path(spark, pattern)
    session.catalog.createTable(
        table, pattern, file_format, schema, **_partition_options(pattern), **options
    )
    return spark.table(table)


def register_parquet(spark: SparkSession, table: str, pattern: str) -> DataFrame:
    """Register Parquet files as an external table, with partition columns after the data columns."""
    return register(spark, table, pattern, "parquet", None)


def register_json(
    spark: SparkSession,
    table: str,
    pattern: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Register JSON Lines files as an external table. A malformed record fails the query."""
    return register(spark, table, pattern, "json", schema, mode="FAILFAST")


def register_csv(
    spark: SparkSession,
    table: str,
    pattern: str,
    schema: StructType | str | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Register CSV files with headers and doubled quotes as an external table. A malformed record fails the query.

    An empty field is read as null and ``""`` as the empty string. Quoted fields may span multiple lines, which
    makes files unsplittable, so large tables should consist of many files. ``line_end`` is the record separator
    and defaults to the line ending of the first header.
    """
    if line_end is None:
        header = spark.read.text(pattern, lineSep="\n").first()
        line_end = "\r\n" if header and header.value.endswith("\r") else "\n"
    return register(
        spark,
        table,
        pattern,
        "csv",
        schema,
        header="true",
        enforceSchema="false",
        inferSchema=str(schema is None).lower(),
        multiLine="true",
        escape='"',
        lineSep=line_end,
        # Spark reads any field equal to this sentinel as null, even when quoted, so it must not match real data.
        nullValue=uuid.uuid4().hex,
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
        columnPruning="false",
    )
