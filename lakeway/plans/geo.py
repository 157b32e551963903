"""Geometry jobs over the map tables: ingest, measure, split, snap, union and export."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lakeway.functions import geojson, geometry, wkb, wkt
from lakeway.functions.geodesy import length_metres
from lakeway.operators import features
from lakeway.operators.features import Extent
from lakeway.operators.noding import node_lines
from lakeway.operators.profile import stack
from lakeway.operators.roads.network import build_vertices, decode_drivable_roads
from lakeway.operators.roads.router import explode_trip_endpoints, build_vertex_index
from lakeway.operators.roads.segments import locate_connectors
from lakeway.operators.union import union_lines
from lakeway.parallel import run_concurrently, repartition_small_scan
from lakeway.sources.catalog import (
    create_namespace,
    replace_table,
    create_scratch_namespace,
)
from lakeway.sources.layout import cluster_by_range
from lakeway.sources.tables import MAP_TABLES, read_table
from lakeway.workspace import write_scratch

# Bounding box diagonals for the default extent (Victoria, Canada) and the global extent.
CITY_EXTENT = "LINESTRING(-123.45466 48.39195,-123.28350 48.52226)"
WORLD_EXTENT = "LINESTRING(-180 -90,180 90)"

# The EPSG code of the North American Datum of 1983.
NAD83_SRID = 4269

STREET_KEYS = ("primary_name", "tile_x", "tile_y")


def _read_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.valid_lines(
        repartition_small_scan(read_table(spark, data_dir, "map_segments"), "id")
    )


def ingest_map(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Write valid map features with decoded geometry and return a status report covering all features."""
    namespace = namespace or create_scratch_namespace(spark, "ingested")
    create_namespace(spark, namespace)

    def ingest_table(name: str) -> DataFrame:
        is_line_table = name == "map_segments"
        decode = features.decode_lines if is_line_table else features.decode_points
        # Materialize so the geometry is decoded once for both the table and the report.
        decoded_df = write_scratch(decode(read_table(spark, data_dir, name))).frame
        replace_table(features.filter_valid(decoded_df), f"{namespace}.{name}")
        points_sql = (
            "geometry.points"
            if is_line_table
            else "if(geometry IS NULL, NULL, array(geometry))"
        )
        return decoded_df.withColumn("points", expr(points_sql)).selectExpr(
            "id",
            "status",
            "geometry.srid",
            "array_size(points) AS point_count",
            "points[0].x AS first_x",
            "points[0].y AS first_y",
            "element_at(points, -1).x AS last_x",
            "element_at(points, -1).y AS last_y",
        )

    reports = run_concurrently(
        spark, [partial(ingest_table, name) for name in MAP_TABLES]
    )
    return stack(dict(zip(MAP_TABLES, reports)), "table_name")


def trip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode both endpoints of each trip as hex WKB points, or null for invalid coordinates."""
    endpoints = explode_trip_endpoints(read_table(spark, data_dir, "trip_requests"))
    return endpoints.select(
        "trip_id",
        "trip_end",
        "geometry.srid",
        F.hex(wkb.point_encoder()("geometry")).alias("wkb_hex"),
    )


def places_with_srid(
    spark: SparkSession, data_dir: str, srid: int = NAD83_SRID
) -> DataFrame:
    """Set the SRID of place points without reprojecting, to fix data published with the wrong SRID."""
    places = features.valid_points(read_table(spark, data_dir, "map_places"))
    return features.set_srid(places, srid).select("id", "geometry.*")


def line_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's envelope and check that the stored ``bbox``, which extent filters rely on, covers it."""
    covers_sql = """bbox.xmin <= xmin AND bbox.xmax >= xmax AND bbox.ymin <= ymin AND bbox.ymax >= ymax
        AND NOT (isnan(bbox.xmax) OR isnan(bbox.ymax))"""
    return (
        _read_valid_lines(spark, data_dir)
        .selectExpr(
            "id", "bbox", f"inline(array({geometry.envelope('geometry.points')}))"
        )
        .withColumn("bbox_covers", expr(f"coalesce({covers_sql}, false)"))
        .drop("bbox")
    )


def extract_extent(
    spark: SparkSession,
    data_dir: str,
    extent: str = CITY_EXTENT,
    namespace: str | None = None,
) -> DataFrame:
    """Write the features fully within ``extent``, sorted for lookup by id, and return their bounding boxes."""
    bbox = Extent.from_wkt(extent)
    namespace = namespace or create_scratch_namespace(spark, "extract")
    create_namespace(spark, namespace)

    def extract_table(name: str) -> DataFrame:
        replace_table(
            features.filter_within_extent(read_table(spark, data_dir, name), bbox),
            f"{namespace}.{name}",
            cluster_by_range("id"),
        )
        return spark.table(f"{namespace}.{name}").select(
            "id", "bbox.xmin", "bbox.xmax", "bbox.ymin", "bbox.ymax"
        )

    extracts = run_concurrently(
        spark, [partial(extract_table, name) for name in MAP_TABLES]
    )
    return stack(dict(zip(MAP_TABLES, extracts)), "table_name")


def line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's length in metres on the WGS84 ellipsoid."""
    return _read_valid_lines(spark, data_dir).selectExpr(
        "id", f"{length_metres('geometry.points')} AS length_m"
    )


def line_substrings(
    spark: SparkSession, data_dir: str, start: float = 0.25, end: float = 0.75
) -> DataFrame:
    """Extract the substring of each line between two fractions of its planar length."""
    substring_sql = f"explode(array({geometry.line_substring('geometry.points', start, end)})) AS points"
    return (
        _read_valid_lines(spark, data_dir)
        .selectExpr("id", substring_sql)
        .selectExpr("id", *describe_line("points"))
    )


def describe_line(points: str) -> list[str]:
    """Return SQL expressions for a line's endpoints, planar length and WKT."""
    return [
        f"{points}[0].x AS start_x",
        f"{points}[0].y AS start_y",
        f"element_at({points}, -1).x AS end_x",
        f"element_at({points}, -1).y AS end_y",
        f"{geometry.planar_length(points)} AS planar_length",
        f"{wkt.line_text(points)} AS wkt",
    ]


def connector_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the position of each connector entry along its own segment."""
    return locate_connectors(_read_valid_lines(spark, data_dir)).drop("at")


def snap_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each place to its nearest road vertex, with no distance limit."""
    vertices = build_vertices(
        decode_drivable_roads(read_table(spark, data_dir, "map_segments"))
    ).frame
    places = features.valid_points(read_table(spark, data_dir, "map_places"))
    snapped_places = build_vertex_index(vertices).nearest(places, ["id"])
    return snapped_places.selectExpr(
        "id AS place_id", "connector_id", "distance AS distance_degrees"
    )


def _read_street_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    named_segments = read_table(spark, data_dir, "map_segments").filter(
        "names.`primary` IS NOT NULL"
    )
    return features.valid_lines(
        repartition_small_scan(named_segments, "id")
    ).selectExpr(
        "id",
        "geometry",
        "names.`primary` AS primary_name",
        "int(floor(geometry.points[0].x)) AS tile_x",
        "int(floor(geometry.points[0].y)) AS tile_y",
    )


def street_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union segments into one geometry per street name and one-degree map tile."""
    return union_lines(
        _read_street_lines(spark, data_dir), STREET_KEYS
    ).withColumnRenamed("line_count", "segments")


def dissolved_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lines at intersections and remove overlaps per street and map tile, returning one row per line."""
    return node_lines(_read_street_lines(spark, data_dir), STREET_KEYS).selectExpr(
        *STREET_KEYS,
        "id AS segment_id",
        "part_no",
        f"{geometry.planar_length('geometry.points')} AS planar_length",
        f"{geojson.line_json('geometry.points')} AS geojson",
    )


def export_geojson(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Export all valid segments and places to ``table`` as JSON Lines, overwriting the previous export."""
    table = table or f"{create_scratch_namespace(spark, 'export')}.geojson"
    places = features.valid_points(read_table(spark, data_dir, "map_places"))
    geojson_by_table = {
        "map_segments": _read_valid_lines(spark, data_dir).selectExpr(
            "id", f"{geojson.line_json('geometry.points')} AS geojson"
        ),
        "map_places": places.selectExpr(
            "id", f"{geojson.point_json('geometry')} AS geojson"
        ),
    }
    replace_table(stack(geojson_by_table, "table_name"), table, file_format="json")
    return spark.table(table)
