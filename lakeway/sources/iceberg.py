"""Read an Iceberg table snapshot from a metadata file using Spark's built-in data sources.

Manifests are read and validated as DataFrames, and the live data files are passed to Spark's Parquet reader
as a fixed file list. Features that would make a plain Parquet scan incorrect raise an error.
"""

from __future__ import annotations

import gzip
import json
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from lakeway.sources import files
from lakeway.workspace import checkpoint, new_folder_path, unique_name

# Spark ships this reader, but registers the short name "avro" only with an optional package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Maps Iceberg primitive types to Spark SQL types.
_PRIMITIVE_TYPES = {
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "timestamptz": "timestamp",
    "string": "string",
    "binary": "binary",
}
# Manifest entry status for a file that was deleted from the table.
_STATUS_DELETED = 2
_GZIP_MAGIC = b"\x1f\x8b"
_SCAN_OPTIONS = files.PINNED_OPTIONS | {
    "ignoreMissingFiles": "false",
    "ignoreCorruptFiles": "false",
}


class UnsupportedIcebergTable(ValueError):
    """Raised when a table uses a feature that requires the Iceberg runtime."""


@dataclass(frozen=True)
class TableState:
    """The schema of one snapshot, and the ``path`` and ``size_bytes`` of its live data files."""

    schema: StructType
    data_files: DataFrame


def read_state(spark: SparkSession, metadata_path: str) -> TableState:
    """Read the current snapshot recorded in the metadata file, even if the table has newer commits."""
    content = (
        spark.read.format("binaryFile")
        .load(files.escape_wildcards(metadata_path))
        .first()
        .content
    )
    metadata = json.loads(
        gzip.decompress(content) if content.startswith(_GZIP_MAGIC) else content
    )
    if metadata["format-version"] > 2:
        raise UnsupportedIcebergTable(
            f"Format version {metadata['format-version']} is not supported."
        )
    schema = StructType.fromDDL(_to_spark_type(_current_schema(metadata)))
    return TableState(schema, _list_live_files(spark, _list_manifests(spark, metadata)))


def read_iceberg(spark: SparkSession, metadata_path: str) -> DataFrame:
    """Read the table as of the current snapshot in ``metadata_path``. A missing data file fails the query."""
    return _scan_data_files(read_state(spark, metadata_path))


def verify_data_files(state: TableState) -> TableState:
    """Verify that all data files can be opened and return ``state``. Only file footers are read, in parallel."""
    _scan_data_files(state).count()
    return state


def register_iceberg(
    spark: SparkSession, namespace: str, name: str, state: TableState
) -> None:
    """Register a snapshot as an external table, backed by a file manifest under the namespace location."""
    folder = f"{unquote(spark.catalog.getDatabase(namespace).locationUri)}/{unique_name(name)}"
    manifest_folder = files.write_file_manifest(state.data_files, folder)
    files.register(
        spark,
        f"{namespace}.{name}",
        manifest_folder,
        "parquet",
        state.schema,
        **_SCAN_OPTIONS,
    )


def _scan_data_files(state: TableState) -> DataFrame:
    spark = state.data_files.sparkSession
    manifest_folder = files.write_file_manifest(
        state.data_files, new_folder_path(spark, "pinned")
    )
    return (
        spark.read.schema(state.schema)
        .options(**_SCAN_OPTIONS)
        .parquet(manifest_folder)
    )


def _current_schema(metadata: dict) -> dict:
    schemas = metadata.get("schemas") or [metadata["schema"]]
    current_schema_id = metadata.get("current-schema-id", schemas[-1].get("schema-id"))
    current_schema = next(
        schema for schema in schemas if schema.get("schema-id") == current_schema_id
    )

    # Parquet columns are resolved by name, which is only correct if the name-to-field-ID mapping never changed.
    names_by_id = dict(_field_names(current_schema))
    ids_by_name = {name: field_id for field_id, name in names_by_id.items()}
    for schema in schemas:
        for field_id, name in _field_names(schema):
            if (
                names_by_id.get(field_id, name) != name
                or ids_by_name.get(name, field_id) != field_id
            ):
                raise UnsupportedIcebergTable(
                    f"Column {name} was renamed or re-added, which is not supported."
                )

    transforms = {
        field["transform"]
        for spec in metadata.get("partition-specs", [])
        for field in spec["fields"]
    }
    if "identity" in transforms and "schema.name-mapping.default" in metadata.get(
        "properties", {}
    ):
        raise UnsupportedIcebergTable(
            "Imported files that may lack their partition columns are not supported."
        )
    return current_schema


def _field_names(data_type: dict | str, prefix: str = "") -> Iterator[tuple[int, str]]:
    if isinstance(data_type, dict):
        for field in data_type.get("fields", []):
            yield field["id"], prefix + field["name"]
            yield from _field_names(field["type"], f"{prefix}{field['name']}.")
        for child in ("element", "key", "value"):
            yield from _field_names(data_type.get(child), f"{prefix}{child}.")


def _to_spark_type(data_type: dict | str) -> str:
    if isinstance(data_type, str):
        if data_type.startswith("decimal("):
            return data_type
        if data_type.startswith("fixed["):
            return "binary"
        if data_type not in _PRIMITIVE_TYPES:
            raise UnsupportedIcebergTable(
                f"Columns of type {data_type} are not supported."
            )
        return _PRIMITIVE_TYPES[data_type]
    if data_type["type"] == "list":
        return f"array<{_to_spark_type(data_type['element'])}>"
    if data_type["type"] == "map":
        return f"map<{_to_spark_type(data_type['key'])}, {_to_spark_type(data_type['value'])}>"
    fields = (
        f"`{field['name'].replace('`', '``')}`: {_to_spark_type(field['type'])}"
        for field in data_type["fields"]
    )
    return f"struct<{', '.join(fields)}>"


def _list_manifests(spark: SparkSession, metadata: dict) -> list[str]:
    snapshot_id = metadata.get("current-snapshot-id")
    if snapshot_id in (None, -1):
        return []
    snapshot = {
        snapshot["snapshot-id"]: snapshot for snapshot in metadata["snapshots"]
    }[snapshot_id]
    if "manifest-list" not in snapshot:
        return snapshot["manifests"]
    manifest_list = _read_avro(
        spark, [snapshot["manifest-list"]], "manifest_path string"
    )
    return [row.manifest_path for row in manifest_list.collect()]


def _list_live_files(spark: SparkSession, manifests: list[str]) -> DataFrame:
    file_schema = "struct<content: int, file_path: string, file_format: string, file_size_in_bytes: bigint>"
    entries = _read_avro(
        spark, manifests, f"status int, data_file {file_schema}"
    ).filter(f"status <> {_STATUS_DELETED}")
    rejection_reason_sql = """CASE
        WHEN content <> 0 THEN concat('Delete files such as ', file_path)
        WHEN upper(file_format) <> 'PARQUET' THEN concat('Data files in ', file_format, ' format')
        WHEN NOT coalesce(file_size_in_bytes > 0, false) THEN concat('Data files without a size, such as ', file_path)
    END"""
    live_files = checkpoint(
        entries.select("data_file.*").distinct(),
        refused=F.max(expr(rejection_reason_sql)),
    )
    if live_files.metrics["refused"]:
        raise UnsupportedIcebergTable(
            f"{live_files.metrics['refused']} are not supported."
        )
    return live_files.frame.selectExpr(
        "file_path AS path", "file_size_in_bytes AS size_bytes"
    )


def _read_avro(spark: SparkSession, paths: list[str], schema_ddl: str) -> DataFrame:
    reader = spark.read.format(AVRO_FORMAT).schema(schema_ddl)
    return reader.load([files.escape_wildcards(path) for path in paths])
