"""Tests for road rules, network construction and routing on synthetic segments."""

import math
import random
from itertools import product

import pytest

from lakeway.functions.registry import register_road_rules, register_splitter
from lakeway.operators.features import decode_lines
from lakeway.operators.roads import segments
from lakeway.operators.roads.network import derive_network
from lakeway.operators.roads.router import Router
from lakeway.sources import schemas
from lakeway.sources.catalog import create_scratch_namespace
from tests import brute_force as brute
from tests.builders import line_wkb, segment, create_segment_df
from tests.helpers import assert_rows_equal

LINE = [(0, 0), (10, 0)]
END_CONNECTORS = [("a", 0.0), ("b", 1.0)]
WORLD_DIAGONAL_WKT = "LINESTRING(-180 -90,180 90)"


def test_speed_and_travel_time_sql_functions(spark):
    register_road_rules(spark)
    cases = [
        (30.0, "mph", None, 48.2802),
        (50.0, "km/h", None, 50.0),
        (50.0, None, None, 50.0),
        (30.0, "MPH", None, 30.0),
        (None, "mph", "service", 20.0),
        (None, None, "residential", 30.0),
        (None, None, None, 40.0),
    ]
    speeds_df = spark.createDataFrame(
        cases, "speed double, unit string, class string, expected double"
    )
    assert_rows_equal(
        speeds_df.selectExpr(
            "speed", "unit", "class", "road_speed_kmph(speed, unit, class)"
        ),
        cases,
    )
    line_df = spark.createDataFrame([(line_wkb([(0, 0), (1, 0)]),)], "wkb binary")
    seconds_df = line_df.selectExpr("decode_line(wkb).geometry AS line").selectExpr(
        "road_travel_seconds(line, 36)"
    )
    assert seconds_df.first()[0] == pytest.approx(11131.94908)


def test_one_way_requires_denied_backward_access(spark):
    def make_restriction(access_type, heading):
        return {"access_type": access_type, "when": heading and {"heading": heading}}

    cases = {
        "later": [
            make_restriction("allowed", None),
            None,
            make_restriction("denied", "backward"),
        ],
        "forward": [make_restriction("denied", "forward")],
        "always": [make_restriction("denied", None)],
        "empty": [],
        "null": None,
    }
    df = create_segment_df(
        spark,
        [
            segment(name, LINE, END_CONNECTORS, access_restrictions=cases[name])
            for name in cases
        ],
    )
    assert_rows_equal(
        segments.flatten(df).select("id", "one_way"),
        [(name, name == "later") for name in cases],
    )


def test_reports_first_validation_failure(spark):
    invalid_by_reason = {
        "bad_geometry": [segment("g", LINE, [None], speed=(0, "mph"), geometry=None)],
        "bad_connectors": [
            segment(f"c{i}", LINE, connectors, speed=(0, "mph"))
            for i, connectors in enumerate(
                [
                    [None],
                    [("a", None)],
                    [("a", math.nan)],
                    [("a", 1.5)],
                    [("a", 0.0), ("b", 0.6), ("c", 0.5)],
                ]
            )
        ],
        "bad_speed": [
            segment("s0", LINE, END_CONNECTORS, speed=(0, None)),
            segment("s1", LINE, None, speed=(-5, "mph")),
        ],
    }
    valid_rows = [
        segment("f0", LINE, [("a", 0.9), ("b", 0.5)]),
        segment("f1", [(1, 1)] * 2, []),
        segment("f2", LINE, None),
    ]
    df = create_segment_df(
        spark, valid_rows + [row for rows in invalid_by_reason.values() for row in rows]
    )
    expected = [
        (row["id"], reason)
        for reason, rows in invalid_by_reason.items()
        for row in rows
    ]
    assert_rows_equal(segments.unusable(df).select("id", "reason"), expected)
    assert segments.usable(df).count() == len(valid_rows)


SPLIT_CASES = {
    "plain": (
        [("a", 0.0), ("b", 0.4), ("c", 1.0)],
        [("a", "b", 0.0, 4.0), ("b", "c", 4.0, 10.0)],
    ),
    "repeat": (
        [("a", 0.0), ("b", 0.4), ("c", 0.4), ("d", 1.0)],
        [("a", "b", 0.0, 4.0), ("b", "d", 4.0, 10.0)],
    ),
    "late start": ([("a", 0.2), ("b", 0.7)], [("a", "b", 0.0, 7.0)]),
    "same as first": ([("a", 0.2), ("b", 0.2)], [("a", "b", 0.0, 2.0)]),
    "two at zero": ([("a", 0.0), ("b", 0.0), (None, 1.0)], [("a", None, 0.0, 10.0)]),
    "single": ([("a", 0.0)], []),
    "empty": ([], []),
    "null": (None, []),
    "unusable": ([("a", 0.0), ("b", 2.0)], []),
}


def test_segment_splitting_with_dataframe_api_and_sql(spark):
    df = create_segment_df(
        spark,
        [
            segment(name, LINE, connectors)
            for name, (connectors, _) in SPLIT_CASES.items()
        ],
    )
    expected = [
        (name, piece_no, *piece)
        for name in SPLIT_CASES
        for piece_no, piece in enumerate(SPLIT_CASES[name][1], 1)
    ]
    columns = [
        "id",
        "piece_no",
        "connector_source",
        "connector_target",
        "geometry.points[0].x",
        "geometry.points[1].x",
    ]
    assert_rows_equal(
        segments.split(segments.usable(df)).selectExpr(*columns), expected
    )

    struct_df = decode_lines(df).checkpoint().selectExpr("struct(*) AS segment")
    register_splitter(spark, struct_df.schema["segment"].dataType)
    inner_df = spark.sql(
        "SELECT piece.* FROM {rows}, LATERAL split_segment(segment) piece",
        rows=struct_df,
    )
    assert_rows_equal(inner_df.selectExpr(*columns), expected)
    outer_df = spark.sql(
        "SELECT piece.id FROM {rows} LEFT JOIN LATERAL split_segment(segment) piece ON true",
        rows=struct_df,
    )
    assert outer_df.count() == len(expected) + 4


def test_single_routes(spark):
    street = segment(
        "s", [(0, 0), (1, 0)], END_CONNECTORS, speed=(36, None), one_way=True
    )
    router = Router(derive_network(create_segment_df(spark, [street])))
    geojson = '{"type":"LineString","coordinates":[[0,0],[1,0]]}'
    assert_rows_equal(
        router.route((-5, 1), (7, 1)), [("a", "b", 11131.949079327, geojson)]
    )
    assert_rows_equal(router.route((7, 1), (0.5, 0)), [("b", "a", None, None)])
    assert_rows_equal(router.route((0, 91), (7, 1)), [(None, "b", None, None)])


def test_partitioning_network_into_cells_preserves_routes(spark):
    rng = random.Random(7)
    streets = [
        segment(
            f"{x} {y} {dx}",
            [(x / 100, y / 100), ((x + dx) / 100, (y + 1 - dx) / 100)],
            [(f"{x} {y}", 0.0), (f"{x + dx} {y + 1 - dx}", 1.0)],
            speed=(rng.randint(10, 90), None),
            one_way=rng.random() < 0.2,
        )
        for x, y, dx in product(range(7), range(7), (0, 1))
    ]
    columns = ("trip_id", "origin_lon", "origin_lat", "dest_lon", "dest_lat")
    requests = [
        dict(zip(columns, (trip_id, *(rng.uniform(0, 0.07) for _ in range(4)))))
        for trip_id in range(60)
    ]
    trips_df = spark.createDataFrame(
        requests + requests[:5], schemas.TRIP_REQUESTS_SCHEMA
    )
    reference = brute.RoadNetwork(streets)
    endpoints = reference.snap_trips(requests)
    network = derive_network(create_segment_df(spark, streets))
    partitioned_router = Router(network, cell_edges=35)
    routes = partitioned_router.routes(trips_df).collect()
    assert_rows_equal(
        [(row.trip_id, row.seconds) for row in routes],
        brute.trip_costs(endpoints, reference.links()).items(),
    )
    assert_rows_equal(routes, Router(network).routes(trips_df).collect())
    assert_rows_equal(
        partitioned_router.boxed_travel_times(trips_df, 0.005),
        reference.boxed_costs(endpoints, 0.005).items(),
    )


def test_class_factors_must_be_positive(spark):
    network = derive_network(
        create_segment_df(spark, [segment("s", LINE, END_CONNECTORS, one_way=True)])
    )
    scaled_edge = network.with_class_factors({"primary": 2}).edges.first()
    assert (scaled_edge.cost, scaled_edge.reverse_cost) == (
        2 * network.edges.first().cost,
        -1,
    )
    with pytest.raises(ValueError):
        network.with_class_factors({"primary": 0})
