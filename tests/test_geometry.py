"""Tests for geometry functions and operators, using synthetic shapes."""

import json
import math
import random
from itertools import combinations, pairwise

import pytest

from lakeway.functions import geojson, geometry
from lakeway.functions.curve import hilbert_index
from lakeway.functions.geodesy import length_metres
from lakeway.operators import features, noding
from lakeway.operators.features import Extent
from lakeway.operators.nearest import SiteIndex
from lakeway.operators.noding import node_lines
from lakeway.operators.numbering import number_along_curve
from lakeway.operators.union import union_lines
from tests import brute_force as brute
from tests.builders import create_line_df, line_wkb, create_point_df, point_wkb
from tests.helpers import assert_rows_equal

NAN = math.nan
CORNER = [(0, 0), (2, 0), (2, 2)]


def evaluate_on_lines(spark, build_expr, *lines):
    lines_df = create_line_df(
        spark, {f"{i:05}": points for i, points in enumerate(lines)}
    )
    return [
        row[1]
        for row in sorted(
            lines_df.selectExpr(
                "id", f"{build_expr('geometry.points')} AS result"
            ).collect()
        )
    ]


def test_invalid_wkb_sets_status_without_raising(spark):
    valid_wkb = line_wkb(CORNER)
    # Synthetic test data: deliberately corrupted WKB.
    cases = [
        (valid_wkb, "valid"),
        (line_wkb(CORNER, ">"), "valid"),
        (None, "missing"),
        (b"", "malformed"),
        (valid_wkb[:-1], "malformed"),
        (valid_wkb + b"\0", "malformed"),
        (b"\2" + valid_wkb[1:], "malformed"),
        (valid_wkb[:5] + b"\xff\xff\xff\xff" + valid_wkb[9:], "malformed"),
        (point_wkb(1, 2), "malformed"),
        (line_wkb(CORNER[:1]), "malformed"),
        (line_wkb([(0, 0), (NAN, 0)]), "out_of_range"),
        (line_wkb([(180, 90), (0, 90.1)]), "out_of_range"),
        (b"\1\2", "malformed"),
    ]
    cases_df = spark.createDataFrame(
        cases, "geometry binary, expected string"
    ).coalesce(1)
    for row in features.decode_lines(cases_df).collect():
        assert row.status == row.expected
        assert row.geometry == ((4326, CORNER) if row.status == "valid" else None)


@pytest.mark.parametrize("decode", [features.decode_lines, features.decode_points])
def test_decode_handles_all_null_batch(spark, decode):
    assert_rows_equal(
        decode(spark.createDataFrame([(None,)], "geometry binary")), [(None, "missing")]
    )


def test_decode_points_supports_both_byte_orders(spark):
    rows = [
        (point_wkb(-180, 90),),
        (point_wkb(1.5, 2, ">"),),
        (point_wkb(181, 0),),
        (line_wkb(CORNER),),
    ]
    decoded_df = features.decode_points(
        spark.createDataFrame(rows, "geometry binary").coalesce(1)
    )
    expected = [
        ((4326, -180, 90), "valid"),
        ((4326, 1.5, 2), "valid"),
        (None, "out_of_range"),
        (None, "malformed"),
    ]
    assert_rows_equal(decoded_df, expected, ordered=True)


def test_parse_wkt_lines(spark):
    # Synthetic test data: deliberately malformed WKT.
    bad_wkt = [
        "",
        "LINESTRING(1 2,",
        "LINESTRING(1 2)",
        "LINESTRING(1 2,3 4,)",
        "LINESTRING(1 2 3,4 5 6)",
        "LINESTRING EMPTY",
        "POINT(1 2)",
        "LINESTRING(1 2,NaN 4)",
        "LINESTRING(1d 2,3 4)",
        "xLINESTRING(1 2,3 4)",
    ]
    cases = [(wkt, "malformed") for wkt in bad_wkt] + [
        (None, "missing"),
        ("LINESTRING(1 2,3 400)", "out_of_range"),
    ]
    cases += [
        ("LINESTRING(1 -2,0.5 40)", "valid"),
        (" lineString\t( +1.  -2.0 ,\n.5 4E1 ) ", "valid"),
    ]
    for row in features.parse_wkt_lines(
        spark.createDataFrame(cases, "geometry string, expected string")
    ).collect():
        assert row.status == row.expected
        assert row.geometry == (
            (4326, [(1, -2), (0.5, 40)]) if row.status == "valid" else None
        )


def test_geodesic_lengths_match_known_values(spark):
    half_meridian = 20003931.4586
    expected = {
        ((0, 0), (1, 0)): 111319.4908,
        ((0, 0), (0, 1)): 110574.3886,
        ((179.5, 0), (-179.5, 0)): 111319.4908,
        ((-123.37826, 48.41976), (-123.35214, 48.43891)): 2875.9368,
        ((0, 0), (179, 0)): 179 * 111319.49079327,
        ((0, -90), (0, 90)): half_meridian,
        ((0, 0), (180, 0)): half_meridian,
        ((10, 30), (-170, -30)): half_meridian,
        ((0, -30), (179.8, 29.9)): 19989832.8276,
        ((0, 90), (120, 90)): 0.0,
        ((180, 5), (-180, 5)): 0.0,
        ((5, 5), (5, 5)): 0.0,
    }
    assert evaluate_on_lines(spark, length_metres, *expected) == pytest.approx(
        list(expected.values()), abs=2e-4, rel=0
    )


def test_geodesic_lengths_match_iterative_reference_at_all_scales(spark):
    rng = random.Random(2)
    segments = []
    for scale in (1e-5, 1e-3, 0.1, 0.49, 0.7, 5, 80):
        for latitude in (0, 1e-9, 30, -60, 89.9):
            for _ in range(6):
                end_latitude = min(
                    90,
                    max(
                        -90,
                        latitude + rng.choice([0, 1, 1]) * rng.uniform(-scale, scale),
                    ),
                )
                segments.append(
                    [(10, latitude), (10 + rng.uniform(-scale, scale), end_latitude)]
                )
    lengths = evaluate_on_lines(spark, length_metres, *segments)
    assert lengths == pytest.approx(
        [brute.metres(segment) for segment in segments], rel=1e-10, abs=1e-7
    )
    assert lengths == evaluate_on_lines(
        spark, length_metres, *(segment[::-1] for segment in segments)
    )


def test_interpolate_points_and_line_substring(spark):
    fractions = "array(0D, 0.25D, 0.5D, 1D, 1.1D, NULL, double('NaN'))"
    (points,) = evaluate_on_lines(
        spark, lambda line: geometry.interpolate_points(line, fractions), CORNER
    )
    assert [point and point[:2] for point in points] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 2),
        None,
        None,
        None,
    ]
    substrings = evaluate_on_lines(
        spark,
        lambda line: geometry.line_substring(line, 0.25, 0.75),
        CORNER,
        [(3, 4)] * 3,
    )
    assert substrings == [[(1, 0), (2, 0), (2, 1)], [(3, 4), (3, 4)]]
    assert evaluate_on_lines(
        spark, lambda line: geometry.line_substring(line, 0, 0.5), CORNER
    ) == [CORNER[:2]]
    assert evaluate_on_lines(
        spark, lambda line: geometry.line_substring(line, 0.5, 1), CORNER
    ) == [CORNER[1:]]
    with pytest.raises(ValueError):
        geometry.line_substring("line", 0.75, 0.25)


def test_geojson_number_formatting(spark):
    (text,) = evaluate_on_lines(
        spark,
        geojson.line_json,
        [(-1e-10, 1e-7), (120, -0.5), (0.1234567896, 9.9999999999)],
    )
    assert (
        text
        == '{"type":"LineString","coordinates":[[0,0.0000001],[120,-0.5],[0.12345679,10]]}'
    )


def test_consecutive_hilbert_cells_are_adjacent(spark):
    cells_df = create_point_df(
        spark,
        {
            f"{x} {y}": (x + 0.5, y + 0.5)
            for x in range(-32, -16)
            for y in range(16, 32)
        },
    )
    indexed_df = cells_df.selectExpr(
        "geometry.x", "geometry.y", hilbert_index("geometry.x", "geometry.y")
    )
    sorted_rows = sorted(indexed_df.collect(), key=lambda row: row[2])
    assert all(math.dist(a[:2], b[:2]) == 1 for a, b in pairwise(sorted_rows))


def test_extent_from_wkt():
    assert Extent.from_wkt("LINESTRING(3 -4,1 2e0)") == Extent(1, 3, -4, 2)
    assert Extent.from_wkt(" polygon ((0 0, 5 0, 5 1, 0 0))") == Extent(0, 5, 0, 1)
    assert Extent.from_wkt(
        "GEOMETRYCOLLECTION(POINT(1 2), LINESTRING(0 0,3 1))"
    ) == Extent(0, 3, 0, 2)
    for wkt in ("", "LINESTRING EMPTY", "POINT(1 2 3)", "LINESTRING(1 2,3)"):
        with pytest.raises(ValueError):
            Extent.from_wkt(wkt)


def test_extent_filter_keeps_only_contained_boxes_and_is_pushed_down(
    spark, tmp_path, capsys
):
    boxes = {
        "touching": (0.0, 1.0, 0.0, 1.0),
        "crossing": (0.5, 1.5, 0.0, 1.0),
        "nan low": (NAN, 1.0, 0.0, 1.0),
        "nan high": (0.0, NAN, 0.0, 1.0),
        "null side": (0.0, 1.0, None, 1.0),
        "null": None,
    }
    schema = (
        "id string, bbox struct<xmin: float, xmax: float, ymin: float, ymax: float>"
    )
    spark.createDataFrame(list(boxes.items()), schema).coalesce(1).write.parquet(
        str(tmp_path / "boxes")
    )
    filtered_df = features.filter_within_extent(
        spark.read.parquet(str(tmp_path / "boxes")), Extent(0, 1, 0, 1)
    )
    assert [row.id for row in filtered_df.collect()] == ["touching"]
    filtered_df.explain("formatted")
    assert "GreaterThanOrEqual(bbox.xmin" in capsys.readouterr().out


def test_nearest_site_is_exact_with_duplicates_ties_and_distant_points(
    spark, monkeypatch
):
    rng = random.Random(3)
    sites = {f"grid {x} {y}": (x, y) for x in range(8) for y in range(8)}
    sites |= {
        f"dense {i}": (rng.gauss(3, 1e-7), rng.gauss(3, 1e-7)) for i in range(100)
    }
    sites |= {f"pile {rng.random()}": (20, 20) for _ in range(100)}
    points = {
        f"near {i}": (rng.uniform(-2, 22), rng.uniform(-2, 22)) for i in range(100)
    }
    points |= {
        "tie": (4.5, 4.5),
        "far": (-179, -89),
        "on pile": (20, 20),
        "in crowd": (3, 3 + 1e-8),
        "none": None,
    }
    points |= {f"depot {i}": (1.2, 6.7) for i in range(50)} | {"also none": None}
    numbered_sites = number_along_curve(
        create_point_df(spark, sites).withColumnRenamed("id", "site"),
        ["site"],
        "number",
    )
    lookup_dfs = []
    original_descend = SiteIndex._descend
    monkeypatch.setattr(
        SiteIndex,
        "_descend",
        lambda index, df: lookup_dfs.append(df) or original_descend(index, df),
    )
    index = SiteIndex.build(numbered_sites.frame, "number", "site", fanout_bits=2)
    nearest_df = index.nearest(create_point_df(spark, points), ["id"])
    assert lookup_dfs[0].selectExpr("explode(points)").count() == len(
        set(points.values()) - {None}
    )
    expected = [
        (
            name,
            *(
                min((math.dist(point, coords), site) for site, coords in sites.items())
                if point
                else (None, None)
            ),
        )
        for name, point in points.items()
    ]
    assert_rows_equal(nearest_df.select("id", "distance", "site"), expected)


def test_nearest_uses_distance_in_degrees_and_returns_null_without_sites(spark):
    sites_df = create_point_df(spark, {"east": (1.5, 60), "north": (0, 61)})
    sites_df = sites_df.selectExpr("id AS site", "geometry", "xxhash64(id) AS n")
    point_df = create_point_df(spark, {"p": (0, 60)})
    assert (
        SiteIndex.build(sites_df, "n", "site").nearest(point_df, ["id"]).first().site
        == "north"
    )
    empty_index = SiteIndex.build(sites_df.filter("n = 0"), "n", "site")
    assert_rows_equal(
        empty_index.nearest(point_df, ["id"]), [("p", None, None, None, None)]
    )


def test_union_deduplicates_lines(spark):
    lines_df = create_line_df(
        spark,
        {
            "a1": CORNER,
            "a2": CORNER[::-1],
            "b1": CORNER,
            "b2": [(5, 5), (6, 6)],
            "b3": CORNER,
        },
    )
    streets_df = union_lines(
        lines_df.selectExpr("left(id, 1) AS street", "*"), ["street"]
    )
    rows = {row.street: row for row in streets_df.collect()}
    assert rows["a"][1:] == (
        2,
        0,
        2,
        0,
        2,
        '{"type":"LineString","coordinates":[[0,0],[2,0],[2,2]]}',
    )
    assert json.loads(rows["b"].geojson) == {
        "type": "MultiLineString",
        "coordinates": [[[0, 0], [2, 0], [2, 2]], [[5, 5], [6, 6]]],
    }


def test_union_of_skewed_key_is_complete_and_deduplicated(spark):
    points_expr = "array(named_struct('x', id % 3000 / 100, 'y', 0D), named_struct('x', 0D, 'y', 1D))"
    geometry_expr = f"named_struct('srid', 4326, 'points', {points_expr}) AS geometry"
    lines_df = spark.range(60_000).selectExpr("'Main' AS street", geometry_expr)
    (street,) = union_lines(lines_df, ["street"]).collect()
    assert (street.line_count, len(json.loads(street.geojson)["coordinates"])) == (
        60_000,
        3000,
    )


def collect_noded_lines(spark, lines, **options):
    lines_df = create_line_df(spark, lines).selectExpr(
        "nullif(left(id, 1), 'n') AS street", "*"
    )
    return {
        (row.id, row.part_no): row.geometry.points
        for row in node_lines(lines_df, ["street"], **options).collect()
    }


def test_noding_splits_at_intersections_and_removes_overlaps(spark):
    lines = {
        "a1": [(0, 0), (1, 0), (4, 0)],
        "a2": [(2, -1), (2, 1)],
        "b1": [(0, 0), (3, 0)],
        "b2": [(4, 0), (2, 0)],
        "b3": [(1, 1), (1, 0)],
        "b4": [(9, 9), (9, 9)],
        "n1": [(0, 0), (2, 2), (2, 0), (0, 2)],
    }
    assert collect_noded_lines(spark, lines) == {
        ("a1", 1): [(0, 0), (1, 0), (2, 0)],
        ("a1", 2): [(2, 0), (4, 0)],
        ("a2", 1): [(2, -1), (2, 0)],
        ("a2", 2): [(2, 0), (2, 1)],
        ("b1", 1): [(0, 0), (1, 0)],
        ("b1", 2): [(1, 0), (2, 0), (3, 0)],
        ("b2", 1): [(4, 0), (3, 0)],
        ("b3", 1): [(1, 1), (1, 0)],
        ("n1", 1): [(0, 0), (1, 1)],
        ("n1", 2): [(1, 1), (2, 2), (2, 0), (1, 1)],
        ("n1", 3): [(1, 1), (0, 2)],
    }


def test_noding_preserves_coverage_regardless_of_tile_size(spark):
    rng = random.Random(4)
    lines = {}
    for line_no in range(250):
        x, y = rng.randrange(25), rng.randrange(25)
        (dx, dy), steps = rng.choice([(1, 0), (0, 1), (1, 1), (1, -1)]), rng.randint(
            1, 3
        )
        lines[f"a{line_no:03}"] = [(x, y), (x + steps * dx, y + steps * dy)]

    def split_into_half_steps(points):
        for a, b in pairwise(points):
            count = int(2 * max(abs(b[0] - a[0]), abs(b[1] - a[1])))
            vertices = [
                (a[0] + (b[0] - a[0]) * i / count, a[1] + (b[1] - a[1]) * i / count)
                for i in range(count + 1)
            ]
            yield from pairwise(vertices)

    parts = collect_noded_lines(spark, lines, legs_per_tile=3)
    assert parts == collect_noded_lines(spark, lines, legs_per_tile=1000)
    paths = [list(split_into_half_steps(points)) for points in parts.values()]
    covered_steps = [frozenset(step) for path in paths for step in path]
    assert len(covered_steps) == len(set(covered_steps))
    assert set(covered_steps) == {
        frozenset(step)
        for points in lines.values()
        for step in split_into_half_steps(points)
    }
    interiors = [{step[0] for step in path[1:]} for path in paths]
    endpoints = {point for path in paths for point in (path[0][0], path[-1][1])}
    assert not any(interior & endpoints for interior in interiors) and not any(
        a & b for a, b in combinations(interiors, 2)
    )


def test_long_diagonal_is_replicated_only_to_intersecting_tiles(spark, monkeypatch):
    tiled_dfs, original_tiles = [], noding._tiles
    monkeypatch.setattr(
        noding,
        "_tiles",
        lambda *args: tiled_dfs.append(original_tiles(*args)) or tiled_dfs[0],
    )
    crossing_lines = {
        f"a{step:03}": [(step / 4 - 0.01, step / 4), (step / 4 + 0.01, step / 4)]
        for step in range(1, 300)
    }
    parts = collect_noded_lines(spark, {"a": [(0, 0), (75, 75)], **crossing_lines})
    assert [parts["a", part_no][-1] for part_no in range(1, 301)] == [
        (step / 4, step / 4) for step in range(1, 301)
    ]
    assert len(parts) == 300 + 2 * len(crossing_lines) and tiled_dfs[0].count() < 2000
