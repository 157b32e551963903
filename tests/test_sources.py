"""Tests for file scans, catalog operations and table layouts."""

from datetime import date
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark import StorageLevel
from pyspark.sql.functions import expr

from lakeway.plans import lake, scans
from lakeway.plans.reports.map_content import summarise_places
from lakeway.plans.tpch import portable_sql
from lakeway.plans.tpch.suite import SUITE, compare_lake_with_loaded
from lakeway.sources import catalog, datasets, files, schemas
from lakeway.sources.layout import (
    bucket_by_key,
    cluster_by_location,
    cluster_by_range,
    estimate_file_count,
)
from lakeway.sources.statements import StatementError, read_statements, run_statements
from lakeway.sources.tables import read_table, trade_patterns
from lakeway.workspace import unique_name
from tests import brute_force as brute
from tests.helpers import (
    CITY_BBOX,
    WORLD_BBOX,
    assert_matches_sql,
    assert_rows_equal,
    duckdb_over,
    get_physical_plan,
)


@pytest.fixture
def namespace(spark):
    return catalog.create_scratch_namespace(spark, "test")


def compute_expected_fingerprints(data_dir):
    for name in schemas.TRADE_SCHEMAS:
        rows = [list(row.values()) for row in brute.table(data_dir, f"lake_{name}")]
        yield name, len(rows[0]), len(rows), sum(row.count(None) for row in rows), sum(
            row[0] for row in rows
        )


def test_csv_preserves_nulls_and_special_characters(spark, namespace, tmp_path):
    texts = [
        None,
        "",
        "NULL",
        "\\N",
        " padded ",
        'say "hi"',
        '"',
        '""',
        "a,b",
        "back\\",
    ]
    texts += ["\t", "a\nb", "a\r\nb", "a\rb", "é漢", "#x"]
    fields = [
        "" if text is None else '"' + text.replace('"', '""') + '"' for text in texts
    ]
    records = [f"{i},{field},1.50,2020-02-29\n" for i, field in enumerate(fields)]
    for part in (0, 1):
        (tmp_path / f"{part}.csv").write_bytes(
            "".join(["id,text,price,day\n", *records[part::2]]).encode()
        )
    schema = "id int, text string, price decimal(5,2), day date"
    df = files.register_csv(spark, f"{namespace}.t", f"{tmp_path}/*.csv", schema)
    assert_rows_equal(
        df,
        [(i, text, Decimal("1.50"), date(2020, 2, 29)) for i, text in enumerate(texts)],
    )


def test_csv_with_crlf_line_endings_and_inferred_schema(spark, namespace, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'id,text\r\n1,plain\r\n2,"two\r\nlines\nhere"\r\n3,\r\n'
    )
    df = files.register_csv(spark, f"{namespace}.t", str(tmp_path))
    assert df.dtypes == [("id", "int"), ("text", "string")]
    assert_rows_equal(df, [(1, "plain"), (2, "two\r\nlines\nhere"), (3, None)])


# Synthetic records, intentionally malformed for this test.
@pytest.mark.parametrize(
    "register, content",
    [
        (files.register_csv, "id,text\nx,a\n"),
        (files.register_csv, "id,text\n1,a,extra\n"),
        (files.register_csv, "id,text\n1\n"),
        (files.register_csv, 'id,text\n1,"a"b"\n'),
        (files.register_csv, "text,id\n1,2\n"),
        (files.register_json, '{"id": 1}\n{"id": 2, "text\n'),
        (files.register_json, '{"id": "one"}\n'),
    ],
)
def test_malformed_record_raises(spark, namespace, tmp_path, register, content):
    (tmp_path / "data").write_text(content)
    df = register(spark, f"{namespace}.t", str(tmp_path), "id int, text string")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        df.select("id").collect()


def test_places_are_flattened_from_nested_json(spark, data_dir, namespace, tmp_path):
    (tmp_path / "places.json").write_text(
        '{"id": "a", "names": {"primary": "Inn"}, "categories": {"primary": "bar", "alternate": ["x", null]},'
        ' "addresses": [{"locality": "Here"}, {"locality": "There"}], "confidence": 0.5}\n'
        '{"id": "b", "addresses": []}\n'
    )
    schema = read_table(spark, data_dir, "map_places").drop("geometry").schema
    places_df = summarise_places(
        files.register_json(spark, f"{namespace}.t", str(tmp_path), schema)
    )
    assert_rows_equal(
        places_df,
        [("a", "Inn", "bar", 2, "Here", 0.5), ("b", None, None, None, None, None)],
    )


def test_parses_wkt_with_at_least_two_points_even_if_out_of_bounds(spark):
    wkt_strings = ["LINESTRING(200 1,203 5)", " linestring ( 0 1e0 , 0 1 , 0 3 ) "]
    wkt_strings += ["LINESTRING(1 2)", "LINESTRING(1 2,", None]
    report_df = scans.parsed_lines(
        spark.createDataFrame(list(enumerate(wkt_strings)), "id int, geometry string")
    )
    unparsed_rows = [(i, False, None, None, None, None) for i in (2, 3, 4)]
    assert_rows_equal(
        report_df,
        [(0, True, 2, 200.0, 1.0, 5.0), (1, True, 3, 0.0, 1.0, 2.0), *unparsed_rows],
    )


def test_glob_preserves_partition_values_and_skips_unmatched_files(spark, tmp_path):
    bbox_expr = "named_struct('xmin', x, 'xmax', x, 'ymin', x, 'ymax', x) AS bbox"
    rows = [
        ("a", "one", 1.0),
        ("a", "one", float("nan")),
        ("a", "two", None),
        ("b", "one", 5.0),
    ]
    df = spark.createDataFrame(rows, "theme string, type string, x float").selectExpr(
        "theme", "type", bbox_expr
    )
    df.write.partitionBy("theme", "type").parquet(str(tmp_path / "tree"))
    (tmp_path / "tree/theme=a/type=one/notes.txt").write_text("not data")
    coverage_df = scans.feature_coverage(
        spark, [f"{tmp_path}/tree/theme=a/type=*/*.parquet"]
    )
    assert_rows_equal(
        coverage_df,
        [("a", "one", 2, 1.0, 1.0, 1.0, 1.0), ("a", "two", 1, None, None, None, None)],
    )


def test_list_files_and_folder_totals(spark, tmp_path):
    for subdir, row_count in (
        ("a b+c/data", 3),
        ("d/data", 0),
        ("d/metadata", 9),
        ("d/data/deeper", 9),
    ):
        spark.range(row_count).coalesce(1).write.mode("append").parquet(
            str(tmp_path / subdir)
        )
    sizes = {
        path.parts[-3]: path.stat().st_size
        for path in tmp_path.glob("*/data/*.parquet")
    }
    (tmp_path / "d/data/empty.parquet").touch()
    (tmp_path / "d/data/_hidden.parquet").touch()
    (tmp_path / "d/data/folder.parquet").mkdir()
    (tmp_path / "d/data/folder.parquet/inner.txt").write_text("not data")
    expected = [
        (f"file:{path}", path.stat().st_size)
        for path in tmp_path.glob("*/data/*.parquet")
        if path.is_file()
    ]
    assert_rows_equal(files.list_files(spark, f"{tmp_path}/*/data/*.parquet"), expected)
    totals_df = scans.folder_totals(spark, str(tmp_path), "*/data/*.parquet")
    assert_rows_equal(
        totals_df, [("a b+c", 1, sizes["a b+c"], 3), ("d", 3, sizes["d"], 0)]
    )
    empty_df = files.list_files(spark, f"{tmp_path}/*/none/*")
    assert (
        empty_df.dtypes == [("path", "string"), ("size_bytes", "bigint")]
        and empty_df.isEmpty()
    )
    assert scans.folder_totals(spark, str(tmp_path), "*/none/*").isEmpty()


def test_replace_and_append_return_row_counts(spark, namespace):
    table = f"{namespace}.t"
    assert catalog.replace_table(spark.range(5), table) == 5
    assert (
        catalog.replace_table(
            spark.range(3).selectExpr("id", "-id AS other"),
            table,
            cluster_by_range("id", files=2),
        )
        == 3
    )
    assert catalog.append(spark.range(7, 8).selectExpr("0L AS other", "id"), table) == 1
    assert_rows_equal(spark.table(table), [(0, 0), (1, -1), (2, -2), (7, 0)])
    with pytest.raises(ValueError):
        catalog.append(spark.range(1), table)


def test_replace_table_preserves_rows_on_failure_and_allows_self_overwrite(
    spark, namespace
):
    table = f"{namespace}.t"
    catalog.replace_table(spark.range(5), table)
    with pytest.raises(Exception, match="planned failure"):
        catalog.replace_table(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('planned failure')) AS id"
            ),
            table,
        )
    assert spark.table(table).count() == 5
    assert catalog.replace_table(spark.table(table).filter("id > 2"), table) == 2
    assert_rows_equal(spark.table(table), [(3,), (4,)])
    assert_rows_equal(
        spark.sql(f"SHOW TABLES IN {namespace}")
        .filter("NOT isTemporary")
        .select("tableName"),
        [("t",)],
    )


def test_failed_table_swap_rolls_back(spark, namespace, monkeypatch):
    table = f"{namespace}.t"
    original_rename = catalog.rename_table
    catalog.replace_table(spark.range(2), table)

    def fail_staging_rename(session, name, new_name):
        if "_staging" in name:
            raise OSError("planned failure")
        original_rename(session, name, new_name)

    monkeypatch.setattr(catalog, "rename_table", fail_staging_rename)
    with pytest.raises(OSError, match="planned failure"):
        catalog.replace_table(spark.range(9), table)
    assert_rows_equal(spark.table(table), [(0,), (1,)])
    assert_rows_equal(
        spark.sql(f"SHOW TABLES IN {namespace}")
        .filter("NOT isTemporary")
        .select("tableName"),
        [("t",)],
    )


def test_storing_monthly_sales_is_idempotent(spark, data_dir, namespace):
    for _ in range(2):
        sales_df = lake.stored_monthly_sales(spark, data_dir, f"{namespace}.sales")
        assert_matches_sql(sales_df, lake.STORED_MONTHLY_SALES_SQL, data_dir)


def test_published_cached_and_loaded_tables_preserve_partition_columns(spark, tmp_path):
    rows = [(1, "places", "place"), (2, "places", "unsorted"), (3, "roads", "segment")]
    source_df = spark.createDataFrame(rows, "id int, theme string, type string")
    source_df.write.partitionBy("theme", "type").parquet(f"{tmp_path}/tree")
    patterns = {
        "whole": f"{tmp_path}/{{tree}}",
        "places": f"{tmp_path}/tree/theme=places/type=*/*.parquet",
        "segments": f"{tmp_path}/tree/theme=roads/type=segment/*.parquet",
    }
    published_namespace = unique_name("test")
    loaded_namespace = unique_name("test")

    def assert_tables_match_source(namespace):
        for name, expected in zip(patterns, (rows, rows[:2], rows[2:])):
            assert spark.table(f"{namespace}.{name}").dtypes == source_df.dtypes
            assert_rows_equal(spark.table(f"{namespace}.{name}"), expected)

    for _ in range(2):
        datasets.publish_parquet(spark, published_namespace, patterns, str(tmp_path))
    assert_tables_match_source(published_namespace)
    datasets.load_tables(spark, loaded_namespace, patterns, {}, str(tmp_path))
    assert_tables_match_source(loaded_namespace)
    catalog.cache_on_disk(spark, [f"{published_namespace}.{name}" for name in patterns])
    assert_tables_match_source(published_namespace)
    spark.catalog.clearCache()

    # Intentionally corrupt one partition to verify that partition pruning skips it.
    for path in tmp_path.glob("tree/theme=places/type=unsorted/*.parquet"):
        path.write_bytes(bytes(path.stat().st_size))
    assert_rows_equal(
        spark.sql(f"SELECT * FROM {published_namespace}.places WHERE type = 'place'"),
        rows[:1],
    )


def test_statements_run_in_given_namespace_and_overwrite_results(
    spark, namespace, tmp_path
):
    other_namespace = catalog.create_scratch_namespace(spark, "test")
    results_namespace = catalog.create_scratch_namespace(spark, "test")
    (tmp_path / "large.sql").write_text(
        "-- Braces {and} comments stay.\nSELECT id FROM orders WHERE id > 1;\n"
    )
    statements = read_statements(spark, f"{tmp_path}/*.sql")
    for source_namespace, row_count in ((namespace, 5), (other_namespace, 3)):
        catalog.replace_table(spark.range(row_count), f"{source_namespace}.orders")
        assert run_statements(
            spark, source_namespace, statements, results_namespace
        ) == {"large": row_count - 2}
        assert spark.table(f"{results_namespace}.large").count() == row_count - 2
    with pytest.raises(StatementError, match="statement large failed"):
        run_statements(
            spark,
            namespace,
            {"large": "SELECT 1 / (id - 4) AS id FROM orders"},
            results_namespace,
        )
    with pytest.raises(LookupError, match="absent"):
        run_statements(spark, "absent", statements, results_namespace)
    assert_rows_equal(spark.table(f"{results_namespace}.large"), [(2,)])


def test_replacing_namespace_preserves_source_files(spark, tmp_path):
    namespace = unique_name("test")
    source_dir = tmp_path / "source"
    spark.range(4).write.parquet(str(source_dir))
    datasets.publish_parquet(spark, namespace, {"old": str(source_dir)}, str(tmp_path))
    for _ in range(2):
        assert datasets.load_tables(
            spark, namespace, {"new": f"{source_dir}/*.parquet"}, {}, str(tmp_path)
        ) == {"new": 4}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        datasets.load_tables(
            spark, namespace, {"new": f"{tmp_path}/absent"}, {}, str(tmp_path)
        )
    assert not spark.catalog.tableExists(f"{namespace}.old")
    assert (
        spark.read.parquet(str(source_dir)).count()
        == spark.table(f"{namespace}.new").count()
        == 4
    )
    assert not any(
        str(source_dir) in path for path in spark.table(f"{namespace}.new").inputFiles()
    )


def test_bucketed_tables_join_without_a_shuffle(spark, namespace):
    session = catalog.create_isolated_session(spark, namespace)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for table in "ab":
        catalog.replace_table(
            session.range(1000), table, bucket_by_key("id", buckets=4)
        )
    joined_df = session.table("a").join(session.table("b"), "id")
    assert "Exchange" not in get_physical_plan(joined_df) and joined_df.count() == 1000
    assert len(session.table("a").inputFiles()) == 4


def test_each_bucket_maps_to_its_own_partition(spark):
    session = catalog.create_isolated_session(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    partitioned_df = bucket_by_key("id", buckets=8).arrange(session.range(1000))
    assert partitioned_df.filter("spark_partition_id() <> pmod(hash(id), 8)").isEmpty()


def test_sorting_buckets_by_date_enables_data_skipping(spark, namespace):
    df = spark.range(400_000).selectExpr(
        "id", "date_add(DATE '1992-01-01', pmod(hash(-id), 2500)) AS day"
    )
    catalog.replace_table(
        df, f"{namespace}.t", bucket_by_key("id", buckets=2, sorted_by=["day"])
    )
    month_df = spark.table(f"{namespace}.t").filter(
        "day BETWEEN DATE '1995-03-01' AND DATE '1995-03-31'"
    )
    assert len(month_df.collect()) > 4000
    scan = month_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000


def test_loaded_copy_joins_orders_to_lineitem_without_a_shuffle(spark, data_dir):
    session = catalog.create_isolated_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    totals_df = lake.yearly_totals_from_loaded_copy(session, data_dir)
    assert (
        "SortMergeJoin" in get_physical_plan(totals_df)
        and "Exchange" not in get_physical_plan(totals_df).partition("SortMergeJoin")[2]
    )
    assert_matches_sql(totals_df, lake.YEARLY_TOTALS_FROM_LOADED_COPY_SQL, data_dir)


def test_range_clustering_avoids_overlap_and_splits_skewed_value(spark, namespace):
    skewed_expr = "CASE id % 9 WHEN 0 THEN NULL WHEN 1 THEN id ELSE 4000 END AS v"
    df = spark.range(0, 9000, numPartitions=8).selectExpr(skewed_expr)
    catalog.replace_table(df, f"{namespace}.t", cluster_by_range("v", files=6))
    values_per_file = [
        [
            float("inf") if row.v is None else row.v
            for row in spark.read.parquet(path).collect()
        ]
        for path in sorted(spark.table(f"{namespace}.t").inputFiles())
    ]
    assert all(
        a <= b
        for a, b in pairwise(value for values in values_per_file for value in values)
    )
    assert (
        sum(map(len, values_per_file)) == 9000 and max(map(len, values_per_file)) < 3000
    )


def test_spatial_clustering_keeps_small_extent_in_few_files(spark, namespace):
    grid_df = spark.range(4096).selectExpr(
        "named_struct('xmin', id % 64 / 4, 'ymin', id DIV 64 / 4) AS bbox"
    )
    catalog.replace_table(grid_df, f"{namespace}.t", cluster_by_location(files=16))
    corner_df = spark.table(f"{namespace}.t").filter("bbox.xmin < 4 AND bbox.ymin < 4")
    assert (
        len(corner_df.inputFiles()) == 16
        and corner_df.select("_metadata.file_path").distinct().count() <= 2
    )


def test_file_count_scales_with_data_size():
    assert [
        estimate_file_count(size) for size in (0, 2 << 30, (2 << 30) + 1, 1 << 40)
    ] == [8, 8, 16, 4096]


@pytest.mark.parametrize(
    ("size", "buckets"), [(1 << 20, 8), (1 << 29, 32), (2 << 30, 128), (1 << 44, 65536)]
)
def test_bucket_count_scales_with_trade_table_size(monkeypatch, size, buckets):
    monkeypatch.setattr(datasets, "total_bytes", lambda spark, pattern: size)
    monkeypatch.setattr(
        datasets,
        "load_tables",
        lambda spark, namespace, patterns, layouts, folder: layouts,
    )
    layouts = datasets.load_trade_tables(None, "copy", trade_patterns("tables"))
    for table in ("lineitem", "orders", "part", "partsupp"):
        assert layouts[table].clause.endswith(f"INTO {buckets} BUCKETS")


def test_publish_and_load_trade_tables(spark, data_dir):
    namespace = unique_name("test")
    expected = list(compute_expected_fingerprints(data_dir))
    spark.range(1).createOrReplaceTempView("orders")
    assert_rows_equal(
        lake.publish_trade_namespace(spark, data_dir, namespace), expected
    )
    spark.catalog.dropTempView("orders")
    assert_rows_equal(lake.load_trade_copy(spark, data_dir, namespace), expected)


def test_cached_tables_are_read_from_disk_cache(spark, data_dir):
    namespace, expected = unique_name("test"), []
    for name, _, row_count, _, key_sum in compute_expected_fingerprints(data_dir):
        path = Path(data_dir, f"lake_{name}.parquet")
        sizes = [
            file.stat().st_size
            for file in (path.glob("*.parquet") if path.is_dir() else [path])
        ]
        expected.append((name, len(sizes), sum(sizes), row_count, key_sum))
    for _ in range(2):
        assert_rows_equal(lake.cache_trade_tables(spark, data_dir, namespace), expected)
    orders_df = spark.table(f"{namespace}.orders")
    assert (
        orders_df.storageLevel == StorageLevel.DISK_ONLY
        and "In-memory table" in get_physical_plan(orders_df)
    )
    spark.catalog.clearCache()


def test_tpch_results_match_between_partitioned_lake_and_loaded_copy(
    spark, data_dir, tmp_path
):
    partition_columns = {"orders": "o_orderstatus", "lineitem": "l_returnflag"}
    for name in schemas.TRADE_SCHEMAS:
        df = read_table(spark, data_dir, f"lake_{name}")
        df.write.parquet(
            f"{tmp_path}/lake_{name}.parquet", partitionBy=partition_columns.get(name)
        )
    results = {
        name: duckdb_over(data_dir).sql(portable_sql(SUITE[name].__name__)).fetchall()
        for name in SUITE
    }
    expected = [(name, len(rows), len(rows), True) for name, rows in results.items()]
    assert_rows_equal(compare_lake_with_loaded(spark, str(tmp_path)), expected)


def test_foreign_key_audit(spark, data_dir):
    expected = []
    for child, child_columns, parent, parent_columns in lake.FOREIGN_KEYS:
        parent_keys = {
            tuple(row[column] for column in parent_columns)
            for row in brute.table(data_dir, f"lake_{parent}")
        }
        child_keys = [
            tuple(row[column] for column in child_columns)
            for row in brute.table(data_dir, f"lake_{child}")
        ]
        orphan_keys = [
            key for key in child_keys if None not in key and key not in parent_keys
        ]
        null_count = sum(None in key for key in child_keys)
        expected.append(
            (
                ",".join(child_columns),
                len(child_keys),
                null_count,
                len(orphan_keys),
                len(set(orphan_keys)),
            )
        )
    assert_rows_equal(lake.audit_foreign_keys(spark, data_dir), expected)


def test_appending_two_extracts(spark, data_dir):
    segments = (
        brute.map_inside(data_dir, CITY_BBOX).segments
        + brute.map_inside(data_dir, WORLD_BBOX).segments
    )
    rows_by_class = {
        name: [row for row in segments if row["class"] == name]
        for name in {row["class"] for row in segments}
    }
    expected = [
        (
            name,
            len(rows),
            len({row["id"] for row in rows}),
            sum(len(row["connectors"] or []) for row in rows),
        )
        for name, rows in rows_by_class.items()
    ]
    assert_rows_equal(lake.append_extracts(spark, data_dir), expected)


def test_spatial_copy_cells_rarely_span_files(spark, data_dir):
    sql = """
        SELECT if(placed, floor(4 * bbox.xmin), NULL)::INT, if(placed, floor(4 * bbox.ymin), NULL)::INT,
               count(*), min(id)
        FROM (SELECT *, abs(bbox.xmin) <= 180 AND abs(bbox.ymin) <= 90 AS placed FROM map_segments)
        GROUP BY ALL"""
    cells_df = lake.cell_stats_from_spatial_copy(spark, data_dir)
    assert_rows_equal(
        cells_df.drop("file_count"), duckdb_over(data_dir).sql(sql).fetchall()
    )
    assert cells_df.agg(expr("sum(file_count - 1)")).first()[0] < estimate_file_count(0)
