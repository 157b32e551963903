"""Tests for the Iceberg reader on small, manually built tables."""

import gzip
import json
import os
import shutil
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeway.plans.scans import order_history
from lakeway.sources.catalog import create_isolated_session
from lakeway.sources.datasets import publish_iceberg
from lakeway.sources.iceberg import AVRO_FORMAT, UnsupportedIcebergTable, read_iceberg
from lakeway.workspace import unique_name
from tests.helpers import assert_rows_equal

EXISTING, ADDED, DELETED = 0, 1, 2


def schema(schema_id, *fields):
    columns = [
        {"id": field_id, "name": name, "required": False, "type": dtype}
        for field_id, name, dtype in fields
    ]
    return {"type": "struct", "schema-id": schema_id, "fields": columns}


KEY_ONLY_SCHEMA = schema(0, (1, "key", "int"))


def size(path):
    return os.path.getsize(path) if os.path.exists(path) else 100


class IcebergTableBuilder:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def data(self, file_name, *keys):
        path = self.folder / "data" / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table({"key": pa.array(keys, pa.int32())}), path)
        return str(path)

    def avro(self, rows, schema_ddl):
        output_dir = self.folder / unique_name("avro")
        self.spark.createDataFrame(rows, schema_ddl).repartition(1).write.format(
            AVRO_FORMAT
        ).save(str(output_dir))
        return str(next(output_dir.glob("*.avro")))

    def snapshot(self, status_by_path, content=0, file_format="PARQUET"):
        entries = [
            (status, 7, (content, path, file_format, size(path)))
            for path, status in status_by_path.items()
        ]
        data_file_type = "struct<content: int, file_path: string, file_format: string, file_size_in_bytes: bigint>"
        manifest = self.avro(
            entries, f"status int, snapshot_id bigint, data_file {data_file_type}"
        )
        manifest_list = self.avro(
            [(manifest, content)], "manifest_path string, content int"
        )
        return {"snapshot-id": 7, "manifest-list": manifest_list}

    def metadata(self, snapshot, schemas=(KEY_ONLY_SCHEMA,), **fields):
        path = self.folder / f"{unique_name('v')}.metadata.json"
        metadata = {
            "format-version": 2,
            "schemas": schemas,
            "current-schema-id": schemas[-1]["schema-id"],
            "current-snapshot-id": 7 if snapshot else -1,
            "snapshots": [snapshot] if snapshot else [],
        }
        path.write_text(json.dumps(metadata | fields))
        return str(path)


@pytest.fixture
def table(spark, tmp_path):
    return IcebergTableBuilder(spark, tmp_path)


def create_session_with_metadata(spark, table, **metadata_paths):
    session = create_isolated_session(spark)
    publish_iceberg(session, unique_name("test"), metadata_paths, str(table.folder))
    return session


def test_reads_current_snapshot_of_each_metadata_file(spark, table):
    old_file = table.data("old.parquet", 1)
    retained_file = table.data("day=1/a,[b].parquet", 2)
    new_file = table.data("day=2/c d%20.parquet", 3)
    table.data("stray.parquet", 99)
    before_path = table.metadata(
        table.snapshot({old_file: ADDED, retained_file: ADDED})
    )
    after_path = table.metadata(
        table.snapshot({old_file: DELETED, retained_file: EXISTING, new_file: ADDED})
    )
    assert_rows_equal(read_iceberg(spark, before_path), [(1,), (2,)])
    assert_rows_equal(read_iceberg(spark, after_path), [(2,), (3,)])
    session = create_session_with_metadata(
        spark, table, before=before_path, after=after_path
    )
    assert_rows_equal(
        session.sql("SELECT * FROM before UNION ALL SELECT * FROM after"),
        [(1,), (2,), (2,), (3,)],
    )


def test_table_without_snapshots_is_empty(spark, table):
    event_type = schema(0, (4, "at", "timestamp"), (5, "price", "decimal(9, 2)"))
    list_type = {"type": "list", "element-id": 3, "element": event_type}
    path = table.metadata(
        None, [schema(0, (1, "key", "long"), (2, "events", list_type))]
    )
    for df in (
        read_iceberg(spark, path),
        create_session_with_metadata(spark, table, t=path).table("t"),
    ):
        assert df.dtypes == [
            ("key", "bigint"),
            ("events", "array<struct<at:timestamp_ntz,price:decimal(9,2)>>"),
        ]
        assert df.isEmpty()


def test_schema_evolution_with_added_and_widened_columns(spark, table):
    schemas = [KEY_ONLY_SCHEMA, schema(1, (1, "key", "long"), (2, "note", "string"))]
    path = table.metadata(table.snapshot({table.data("a.parquet", 5): ADDED}), schemas)
    assert_rows_equal(read_iceberg(spark, path), [(5, None)])


def test_reads_gzipped_format_v1_metadata(spark, table):
    data_file = table.data("a.parquet", 5)
    fields = "file_path: string, file_format: string, file_size_in_bytes: bigint"
    entry = (ADDED, (f"file://{data_file}", "parquet", size(data_file)))
    manifest = table.avro([entry], f"status int, data_file struct<{fields}>")
    snapshots = [{"snapshot-id": 1, "manifests": [manifest]}]
    metadata = {
        "format-version": 1,
        "schema": KEY_ONLY_SCHEMA,
        "current-snapshot-id": 1,
        "snapshots": snapshots,
    }
    path = table.folder / "v1.gz.metadata.json"
    path.write_bytes(gzip.compress(json.dumps(metadata).encode()))
    assert_rows_equal(read_iceberg(spark, str(path)), [(5,)])


def test_rejects_unsupported_table_features(spark, table):
    files = {table.data("a.parquet", 1): ADDED}
    valid_snapshot = table.snapshot(files)
    unsupported_cases = {
        "Delete files": table.metadata(table.snapshot(files, content=1)),
        "ORC format": table.metadata(table.snapshot(files, file_format="ORC")),
        "key was renamed": table.metadata(
            valid_snapshot, [KEY_ONLY_SCHEMA, schema(1, (1, "id", "int"))]
        ),
        "re-added": table.metadata(
            valid_snapshot, [KEY_ONLY_SCHEMA, schema(1, (2, "key", "int"))]
        ),
        "Format version 3": table.metadata(valid_snapshot, **{"format-version": 3}),
    }
    for message, path in unsupported_cases.items():
        with pytest.raises(UnsupportedIcebergTable, match=message):
            read_iceberg(spark, path)


def test_missing_data_file_raises(spark, table):
    files = {
        table.data("a.parquet", 1): ADDED,
        f"{table.folder}/data/lost.parquet": ADDED,
    }
    path = table.metadata(table.snapshot(files))
    with pytest.raises(Exception, match="FILE_NOT_EXIST.*lost.parquet"):
        read_iceberg(spark, path).collect()
    with pytest.raises(Exception, match="FILE_NOT_EXIST.*lost.parquet"):
        create_session_with_metadata(spark, table, t=path)


def test_catalog_entry_size_is_independent_of_file_count(spark, table):
    first_file = table.data("0.parquet", 1)
    copies = [
        shutil.copy(first_file, f"{table.folder}/data/{i}.parquet")
        for i in range(1, 2001)
    ]
    # This orphan file is deliberately invalid Parquet, so reading it would fail the query.
    (table.folder / "data" / "stray.parquet").write_text("half written")
    small_metadata, large_metadata = (
        table.metadata(table.snapshot(dict.fromkeys(paths, ADDED)))
        for paths in ([first_file], copies)
    )
    session = create_session_with_metadata(
        spark, table, small=small_metadata, large=large_metadata
    )
    table_ddls = [
        session.sql(f"SHOW CREATE TABLE {name}").first()[0]
        for name in ("small", "large")
    ]
    assert (
        len(table_ddls[0]) == len(table_ddls[1])
        and len(session.table("large").inputFiles()) == 2000
    )
    assert_rows_equal(session.sql("SELECT sum(key) FROM large"), [(2000,)])


def test_order_history_aggregates_each_snapshot(spark, table):
    def write_orders(file_name, *rows):
        dates, prices = zip(*rows)
        columns = {
            "o_orderdate": pa.array(dates, pa.date32()),
            "o_totalprice": pa.array(prices, pa.decimal128(15, 2)),
        }
        pq.write_table(pa.table(columns), table.folder / file_name)
        return str(table.folder / file_name)

    old_file = write_orders(
        "old.parquet",
        (date(1992, 1, 1), Decimal("1.25")),
        (date(1992, 12, 31), Decimal(2)),
    )
    new_file = write_orders("new.parquet", (date(1997, 1, 1), None), (None, Decimal(4)))
    schemas = [
        schema(0, (1, "o_orderdate", "date"), (2, "o_totalprice", "decimal(15, 2)"))
    ]
    metadata_paths = [
        table.metadata(table.snapshot(files), schemas)
        for files in ({old_file: ADDED}, {old_file: DELETED, new_file: ADDED})
    ]
    assert_rows_equal(
        order_history(spark, metadata_paths),
        [(1, 1992, 2, Decimal("3.25")), (2, 1997, 1, None), (2, None, 1, 4)],
    )
