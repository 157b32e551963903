"""Tests for the road network jobs on the map tables, checked against a pure-Python reference implementation."""

import math
from collections import Counter, defaultdict

import pytest

from lakeway.plans import roads
from lakeway.sources.catalog import create_scratch_namespace
from tests import brute_force as brute
from tests.helpers import (
    CITY_BBOX,
    WORLD_BBOX,
    assert_rows_equal,
    get_physical_plan,
    parse_wkt_points,
)

ID_COLUMNS = ("edge_id", "source_vertex_id", "target_vertex_id")


@pytest.fixture(scope="module")
def expected(data_dir):
    return brute.whole_map(data_dir)


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups.items()


def assert_edges(edges_df, expected_edges):
    columns = [name for name in edges_df.columns if name not in ID_COLUMNS]
    rows = edges_df.collect()
    assert_rows_equal(
        *(
            [[edge[name] for name in columns] for edge in edges]
            for edges in (rows, expected_edges)
        ),
        tolerance=1e-7,
    )
    assert len({row.edge_id for row in rows if row.edge_id > 0}) == len(rows)
    id_pairs = {
        (row[f"connector_{end}"], row[f"{end}_vertex_id"])
        for row in rows
        for end in ("source", "target")
    }
    assert len(id_pairs) == len(dict(id_pairs)) == len(set(dict(id_pairs).values()))
    return id_pairs


def test_quarantine_stores_invalid_segments_unchanged(spark, data_dir, expected):
    table_name = f"{create_scratch_namespace(spark, 'test')}.quarantine"
    reasons = {
        segment["id"]: reason
        for segment in expected.segments
        if (reason := brute.get_rejection_reason(segment))
    }
    assert_rows_equal(
        roads.quarantine_segments(spark, data_dir, table_name), reasons.items()
    )
    source_df = spark.read.parquet(f"{data_dir}/map_segments.parquet")
    assert spark.table(table_name).drop("reason").exceptAll(source_df).isEmpty()


def test_segment_attributes(spark, data_dir, expected):
    result_df = roads.segment_attributes(spark, data_dir)
    expected_rows = [
        {"id": segment["id"], **brute.attributes(segment)}
        for segment in expected.segments
    ]
    assert_rows_equal(
        result_df, [[row[name] for name in result_df.columns] for row in expected_rows]
    )


def test_speeds_one_way_streets_and_costs(spark, data_dir, expected):
    speed_counts = Counter(
        (s["class"], brute.speed(s), brute.posted_speed(s) is not None)
        for s in expected.segments
    )
    assert_rows_equal(
        roads.segments_by_speed(spark, data_dir),
        [(*key, count) for key, count in speed_counts.items()],
    )
    by_class = group_by_key(
        map(brute.attributes, expected.segments), lambda attrs: attrs["class"]
    )
    shares = [
        (road_class, len(group), sum(attrs["one_way"] for attrs in group))
        for road_class, group in by_class
    ]
    assert_rows_equal(roads.one_way_share(spark, data_dir), shares)
    segment_metrics = [
        (s["id"], brute.metres(s["points"]), brute.speed(s)) for s in expected.usable
    ]
    costs = [(*row, row[1] * 3.6 / row[2]) for row in segment_metrics]
    assert_rows_equal(roads.segment_costs(spark, data_dir), costs, tolerance=1e-7)


def test_segment_pieces(spark, data_dir, expected):
    rows_by_key = {
        row[:2]: row for row in roads.segment_pieces(spark, data_dir).collect()
    }
    assert len(rows_by_key) == len(expected.pieces)
    for piece in expected.pieces:
        row, points = rows_by_key[piece["id"], piece["piece_no"]], piece["points"]
        assert all(
            row[name] == value for name, value in piece.items() if name != "points"
        )
        assert_rows_equal(
            [row[4:9]], [(*points[0], *points[-1], brute.planar_length(points))]
        )
        assert brute.planar_length(parse_wkt_points(row.wkt)) == pytest.approx(
            row.planar_length
        )


def test_vertices_have_expected_coordinates_and_contiguous_ids(
    spark, data_dir, expected
):
    rows = roads.network_vertices(spark, data_dir).collect()
    expected_rows = [
        (connector, *point) for connector, point in expected.vertices.items()
    ]
    assert_rows_equal([(row.connector_id, row.x, row.y) for row in rows], expected_rows)
    assert sorted(row.vertex_id for row in rows) == list(range(1, len(rows) + 1))


def test_network_edges(spark, data_dir, expected):
    assert_edges(roads.network_edges(spark, data_dir), expected.edges)


def test_build_city_network_persists_tables(spark, data_dir):
    city = brute.map_inside(data_dir, CITY_BBOX)
    namespace = create_scratch_namespace(spark, "test")
    id_pairs = assert_edges(
        roads.build_city_network(spark, data_dir, namespace=namespace), city.edges
    )
    assert id_pairs <= set(
        spark.table(f"{namespace}.vertices")
        .select("connector_id", "vertex_id")
        .collect()
    )
    assert spark.table(f"{namespace}.quarantine").count() == len(city.segments) - len(
        city.usable
    )
    source_df = spark.read.parquet(f"{data_dir}/map_segments.parquet")
    assert spark.table(f"{namespace}.segments").dtypes == source_df.dtypes


def test_build_report_row_counts_match_reference(spark, data_dir):
    world = brute.map_inside(data_dir, WORLD_BBOX)
    counts = [
        (stage, len(getattr(world, stage)))
        for stage in ("segments", "pieces", "vertices", "edges")
    ]
    quarantine_row = ("quarantine", len(world.segments) - len(world.usable))
    assert_rows_equal(
        roads.world_build_report(spark, data_dir), [*counts, quarantine_row]
    )


def test_rebuild_leaves_no_stale_rows(spark, data_dir):
    city = brute.map_inside(data_dir, CITY_BBOX)
    world = brute.map_inside(data_dir, WORLD_BBOX)
    stages = ("segments", "pieces", "vertices", "edges")
    counts = [
        (stage, len(getattr(city, stage)), len(getattr(world, stage)))
        for stage in stages
    ]
    assert_rows_equal(roads.rebuild_after_interruption(spark, data_dir), counts)


def test_road_rules_are_callable_from_sql(spark, data_dir, expected):
    totals = [
        (
            road_class,
            len(group),
            sum(map(brute.speed, group)) / len(group),
            sum(
                brute.metres(segment["points"]) * 3.6 / brute.speed(segment)
                for segment in group
            ),
        )
        for road_class, group in group_by_key(
            expected.usable, lambda segment: segment["class"]
        )
    ]
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION road_speed_kmph() RETURNS double RETURN 1"
    )
    assert_rows_equal(roads.driving_time_by_class(spark, data_dir), totals)


def test_segment_splitter_is_callable_from_sql(spark, data_dir, expected):
    lengths = defaultdict(list)
    for piece in expected.pieces:
        lengths[piece["id"]].append(brute.planar_length(piece["points"]))
    groups = group_by_key(
        expected.segments,
        lambda segment: (segment["class"], len(lengths[segment["id"]])),
    )
    totals = [
        (*key, len(group), math.fsum(sum(lengths[s["id"]]) for s in group))
        for key, group in groups
    ]
    roads.pieces_per_segment(spark, data_dir)
    result_df = roads.pieces_per_segment(spark, data_dir)
    assert "Join" not in get_physical_plan(result_df)
    assert_rows_equal(result_df, totals)


def test_network_summary(spark, data_dir, expected):
    default_speed_ids = {
        road["id"] for road in expected.roads if brute.posted_speed(road) is None
    }
    totals = [
        (
            *key,
            len(edges),
            len({edge["id"] for edge in edges}),
            sum(edge["length"] for edge in edges) / 1000,
            sum(edge["length"] for edge in edges if edge["one_way"]) / 1000,
            sum(edge["length"] for edge in edges if edge["id"] in default_speed_ids)
            / 1000,
            sum(edge["cost"] for edge in edges) / 3600,
        )
        for key, edges in group_by_key(
            expected.edges, lambda edge: (edge["class"], edge["surface"])
        )
    ]
    assert_rows_equal(roads.network_summary(spark, data_dir), totals)


def test_connector_audit(spark, data_dir, expected):
    source_points = {
        row["id"]: brute.decode(row["geometry"], 1)[1]
        for row in brute.table(data_dir, "map_connectors")
    }
    expected_issues = []
    for connector, point in expected.vertices.items():
        if not source_points.get(connector):
            expected_issues.append(
                (
                    connector,
                    "bad_geometry" if connector in source_points else "missing",
                    None,
                )
            )
        elif (offset := math.dist(point, source_points[connector][0])) > 0.00001:
            expected_issues.append((connector, "displaced", offset))
    assert_rows_equal(roads.connector_audit(spark, data_dir), expected_issues)


def test_source_sink_and_isolated_vertices(spark, data_dir, expected):
    adjacency = brute.build_adjacency_list(
        edge for edge in expected.links() if edge[0] != edge[1]
    )
    in_degree = Counter(
        head for neighbours in adjacency.values() for head, _ in neighbours
    )
    vertex_types = {
        (False, False): "isolated",
        (True, False): "no_exit",
        (False, True): "no_entry",
    }
    expected_rows = [
        (vertex, vertex_type, in_degree[vertex], len(adjacency[vertex]))
        for vertex in expected.vertices
        if (
            vertex_type := vertex_types.get(
                (in_degree[vertex] > 0, len(adjacency[vertex]) > 0)
            )
        )
    ]
    assert_rows_equal(roads.source_and_sink_vertices(spark, data_dir), expected_rows)


def test_weakly_connected_components(spark, data_dir, expected):
    components = brute.strongly_connected_components(
        expected.vertices, [(*edge[:2], 1, 1) for edge in expected.links()]
    )
    id_and_size = {
        component: (min(component), len(component))
        for component in set(components.values())
    }
    result_df = roads.network_components(spark, data_dir, links_per_task=500)
    assert_rows_equal(
        result_df,
        [(vertex, *id_and_size[component]) for vertex, component in components.items()],
    )


def test_strongly_connected_components(spark, data_dir, expected):
    components = brute.strongly_connected_components(
        expected.vertices, expected.links()
    )
    id_and_size = {
        component: (min(component), len(component))
        for component in set(components.values())
    }
    result_df = roads.network_strong_components(spark, data_dir, cell_edges=12)
    assert_rows_equal(
        result_df,
        [(vertex, *id_and_size[component]) for vertex, component in components.items()],
    )
