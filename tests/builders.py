"""Builders for small synthetic test inputs."""

import struct

from lakeway.functions.geometry import LINE_TYPE, POINT_TYPE
from lakeway.sources import schemas

EDGE_SCHEMA = (
    "edge bigint, source bigint, target bigint, cost double, reverse_cost double"
)


def line_wkb(points, order="<"):
    coords = [coord for point in points for coord in point]
    return struct.pack(
        f"{order}BII{len(coords)}d", order == "<", 2, len(points), *coords
    )


def point_wkb(x, y, order="<"):
    return struct.pack(f"{order}BIdd", order == "<", 1, x, y)


def segment(
    segment_id,
    points,
    connectors,
    road_class="primary",
    speed=None,
    one_way=False,
    **overrides,
):
    """Build a raw segment record. ``connectors`` are (id, at) pairs and ``speed`` is a (value, unit) pair."""
    xs, ys = ([float(value) for value in axis] for axis in zip(*points))
    one_way_restriction = {
        "access_type": "denied",
        "when": {"heading": "backward", "during": None, "mode": None},
    }
    return {
        "id": segment_id,
        "geometry": line_wkb(points),
        "bbox": {"xmin": min(xs), "xmax": max(xs), "ymin": min(ys), "ymax": max(ys)},
        "version": 1,
        "subtype": "road",
        "class": road_class,
        "subclass": None,
        "names": None,
        "connectors": connectors
        and [
            entry and dict(zip(("connector_id", "at"), entry)) for entry in connectors
        ],
        "road_surface": None,
        "speed_limits": speed
        and [{"max_speed": dict(zip(("value", "unit"), speed)), "between": None}],
        "access_restrictions": [one_way_restriction] if one_way else None,
        "sources": None,
        **overrides,
    }


def create_segment_df(spark, segments):
    return spark.createDataFrame(segments, schemas.SEGMENTS_SCHEMA)


def create_line_df(spark, lines):
    """Create a DataFrame of ``id`` and decoded ``geometry`` from a mapping of IDs to point lists."""
    rows = [
        (line_id, (4326, [(float(x), float(y)) for x, y in points]))
        for line_id, points in lines.items()
    ]
    return spark.createDataFrame(rows, f"id string, geometry {LINE_TYPE}")


def create_point_df(spark, points):
    """Create a DataFrame of ``id`` and decoded ``geometry`` from a mapping of IDs to points or None."""
    rows = [
        (point_id, point and (4326, float(point[0]), float(point[1])))
        for point_id, point in points.items()
    ]
    return spark.createDataFrame(rows, f"id string, geometry {POINT_TYPE}")


def create_edge_df(spark, edges):
    """Create a DataFrame from (source, target, cost, reverse cost) tuples, with sequential edge IDs starting at 0."""
    rows = [
        (
            edge_id,
            source,
            target,
            *(None if cost is None else float(cost) for cost in costs),
        )
        for edge_id, (source, target, *costs) in enumerate(edges)
    ]
    return spark.createDataFrame(rows, EDGE_SCHEMA)
