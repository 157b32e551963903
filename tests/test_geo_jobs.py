"""Test the geometry jobs on the map tables against a pure Python reference."""

import json
import math
import struct
from collections import defaultdict

import pytest

from lakeway.plans import geo
from lakeway.sources.catalog import create_scratch_namespace
from tests import brute_force as brute
from tests.helpers import (
    CITY_BBOX,
    assert_rows_equal,
    get_physical_plan,
    parse_wkt_points,
)

GEOMETRY_TYPE_BY_TABLE = {"map_segments": 2, "map_connectors": 1, "map_places": 1}


@pytest.fixture(scope="module")
def lines(data_dir):
    return brute.whole_map(data_dir).lines


@pytest.fixture(scope="module")
def places(data_dir):
    decoded = {
        place["id"]: brute.decode(place["geometry"], 1)[1]
        for place in brute.table(data_dir, "map_places")
    }
    return {place_id: points[0] for place_id, points in decoded.items() if points}


def test_ingest_reports_all_features_and_stores_only_valid_ones(spark, data_dir):
    expected = []
    for table_name, geometry_type in GEOMETRY_TYPE_BY_TABLE.items():
        for feature in brute.table(data_dir, table_name):
            status, points = brute.decode(feature["geometry"], geometry_type)
            details = (
                (4326, len(points), *points[0], *points[-1]) if points else (None,) * 6
            )
            expected.append((table_name, feature["id"], status, *details))
    namespace = create_scratch_namespace(spark, "test")
    assert_rows_equal(geo.ingest_map(spark, data_dir, namespace), expected)
    for table_name in GEOMETRY_TYPE_BY_TABLE:
        stored_df = spark.table(f"{namespace}.{table_name}")
        assert stored_df.columns == list(brute.table(data_dir, table_name)[0])
        assert stored_df.count() == sum(
            row[0] == table_name and row[2] == "valid" for row in expected
        )


def test_trip_points(spark, data_dir):
    expected = set()
    for trip in brute.table(data_dir, "trip_requests"):
        for endpoint, prefix in (("origin", "origin"), ("destination", "dest")):
            x = trip[f"{prefix}_lon"]
            y = trip[f"{prefix}_lat"]
            is_valid = brute.is_valid_coordinate(x, y)
            point = (
                (4326, struct.pack("<BIdd", 1, 1, x + 0.0, y + 0.0).hex().upper())
                if is_valid
                else (None, None)
            )
            expected.add((trip["trip_id"], endpoint, *point))
    assert_rows_equal(geo.trip_points(spark, data_dir), expected)


def test_setting_srid_preserves_coordinates(spark, data_dir, places):
    assert_rows_equal(
        geo.places_with_srid(spark, data_dir),
        [(place_id, 4269, *point) for place_id, point in places.items()],
    )


def test_line_envelopes(spark, data_dir, lines):
    expected = []
    for line in lines:
        xs, ys = zip(*line["points"])
        envelope = {"xmin": min(xs), "xmax": max(xs), "ymin": min(ys), "ymax": max(ys)}
        bbox = line["bbox"]
        covers = (
            bool(bbox)
            and None not in bbox.values()
            and brute.is_within_bbox({"bbox": envelope}, **bbox)
        )
        expected.append((line["id"], *envelope.values(), covers))
    assert_rows_equal(geo.line_envelopes(spark, data_dir), expected)


def test_extract_extent(spark, data_dir):
    expected = [
        (table_name, feature["id"], *feature["bbox"].values())
        for table_name in GEOMETRY_TYPE_BY_TABLE
        for feature in brute.table(data_dir, table_name)
        if brute.is_within_bbox(feature, *CITY_BBOX)
    ]
    assert expected
    assert_rows_equal(geo.extract_extent(spark, data_dir), expected)


def test_line_lengths(spark, data_dir, lines):
    lengths_df = geo.line_lengths(spark, data_dir)
    assert get_physical_plan(lengths_df).count("ArrowEvalPython") == 1
    assert_rows_equal(
        lengths_df,
        [(line["id"], brute.metres(line["points"])) for line in lines],
        tolerance=1e-7,
    )


@pytest.mark.parametrize("fractions", [(0.25, 0.75), (0.0, 1.0), (0.5, 0.5)])
def test_line_substrings(spark, data_dir, lines, fractions):
    rows_by_id = {
        row.id: row
        for row in geo.line_substrings(spark, data_dir, *fractions).collect()
    }
    assert len(rows_by_id) == len(lines)
    for line in lines:
        row, points = rows_by_id[line["id"]], brute.substring(
            line["points"], *fractions
        )
        assert_rows_equal(
            [row[1:6]], [(*points[0], *points[-1], brute.planar_length(points))]
        )
        wkt_points = parse_wkt_points(row.wkt)
        assert (wkt_points[0], wkt_points[-1]) == (row[1:3], row[3:5])
        assert set(wkt_points[1:-1]) <= set(line["points"])
        assert brute.planar_length(wkt_points) == pytest.approx(row.planar_length)


def test_connector_points(spark, data_dir, lines):
    expected = []
    for line in lines:
        for position, connector in enumerate(line["connectors"] or [], 1):
            fraction = brute.get_nested_value(connector, "at")
            point = (
                brute.interpolate(line["points"], fraction)
                if fraction is not None and 0 <= fraction <= 1
                else (None, None)
            )
            expected.append(
                (
                    line["id"],
                    position,
                    brute.get_nested_value(connector, "connector_id"),
                    *point,
                )
            )
    assert_rows_equal(geo.connector_points(spark, data_dir), expected)


def test_places_snap_to_nearest_vertex(spark, data_dir, places):
    network = brute.whole_map(data_dir)
    nearest = {place_id: network.snap(*point) for place_id, point in places.items()}
    expected = [
        (place_id, vertex, math.dist(places[place_id], network.vertices[vertex]))
        for place_id, vertex in nearest.items()
    ]
    snapped_df = geo.snap_places(spark, data_dir)
    assert "NestedLoop" not in get_physical_plan(
        snapped_df
    ) and "Cartesian" not in get_physical_plan(snapped_df)
    assert_rows_equal(snapped_df, expected)


@pytest.fixture(scope="module")
def streets(lines):
    lines_by_street = defaultdict(list)
    for line in lines:
        if (name := brute.get_nested_value(line, "names", "primary")) is not None:
            lines_by_street[(name, *map(math.floor, line["points"][0]))].append(
                line["points"]
            )
    return lines_by_street


def test_street_shapes(spark, data_dir, streets):
    rows = geo.street_shapes(spark, data_dir).collect()
    assert {row[:3] for row in rows} == set(streets) and len(rows) == len(streets)
    for row in rows:
        street = streets[row[:3]]
        xs, ys = zip(*(point for points in street for point in points))
        assert row[3:8] == (len(street), min(xs), max(xs), min(ys), max(ys))
        shape = json.loads(row.geojson)
        actual_lines = (
            [shape["coordinates"]]
            if shape["type"] == "LineString"
            else shape["coordinates"]
        )
        expected_lines = (json.loads(brute.json_line(points)) for points in street)
        undirected_lines = sorted(str(min(line, line[::-1])) for line in actual_lines)
        assert undirected_lines == sorted(
            {str(min(line, line[::-1])) for line in expected_lines}
        )


def test_dissolved_streets_preserve_vertices_and_have_bounded_length(
    spark, data_dir, streets
):
    lengths = defaultdict(float)
    points = defaultdict(set)
    for row in geo.dissolved_streets(spark, data_dir).collect():
        lengths[row[:3]] += row.planar_length
        points[row[:3]].update(map(tuple, json.loads(row.geojson)["coordinates"]))
    for key, street in streets.items():
        input_lengths = [brute.planar_length(line) for line in street]
        assert max(input_lengths) - 1e-6 <= lengths[key] <= sum(input_lengths) + 1e-6
        input_points = [
            point
            for line, length in zip(street, input_lengths)
            if length > 1e-8
            for point in line
        ]
        assert {
            (round(x * 1e9) / 1e9, round(y * 1e9) / 1e9) for x, y in input_points
        } <= points[key]


def test_export_geojson_overwrites_previous_export(spark, data_dir, lines, places):
    to_geojson = '{{"type":"{}","coordinates":{}}}'.format
    expected = [
        (
            "map_segments",
            line["id"],
            to_geojson("LineString", brute.json_line(line["points"])),
        )
        for line in lines
    ]
    expected += [
        ("map_places", place_id, to_geojson("Point", brute.json_position(point)))
        for place_id, point in places.items()
    ]
    table_name = f"{create_scratch_namespace(spark, 'test')}.shapes"
    geo.export_geojson(spark, data_dir, table_name)
    exported_df = geo.export_geojson(spark, data_dir, table_name)
    assert all(path.endswith(".json") for path in exported_df.inputFiles())
    assert_rows_equal(exported_df, expected)
