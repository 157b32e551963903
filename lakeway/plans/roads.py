"""Build a road network from raw map segments and validate the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, when

from lakeway.functions import road_rules
from lakeway.functions.geodesy import length_metres
from lakeway.functions.geometry import planar_length
from lakeway.functions.registry import register_road_rules, register_splitter
from lakeway.operators.features import decode_lines, decode_points
from lakeway.operators.graph.cells import CELL_EDGES
from lakeway.operators.graph.components import (
    LINKS_PER_TASK,
    connected_components,
    name_components,
)
from lakeway.operators.graph.strong import strong_components
from lakeway.operators.profile import stack
from lakeway.operators.roads import network, segments
from lakeway.operators.roads.build import (
    STAGES,
    build_network,
    build_stages,
    stored_network,
)
from lakeway.parallel import repartition_small_scan
from lakeway.plans.geo import CITY_EXTENT, WORLD_EXTENT, describe_line
from lakeway.sources.catalog import replace_table, create_scratch_namespace
from lakeway.sources.tables import read_table
from lakeway.workspace import checkpoint


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "map_segments")


def _read_usable_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.usable(repartition_small_scan(_raw(spark, data_dir), "id"))


def quarantine_segments(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Quarantine segments that cannot be split or assigned a cost.

    Writes the full records to ``table`` and returns their IDs and rejection reasons.
    """
    table = table or f"{create_scratch_namespace(spark, 'roads')}.quarantine"
    replace_table(segments.unusable(_raw(spark, data_dir)), table)
    return spark.table(table).select("id", "reason")


def segment_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each nested segment into its routing attributes: name, surface, speed and one-way flag."""
    flattened = segments.flatten(_raw(spark, data_dir))
    return flattened.select(
        "id", "class", "subclass", "primary_name", "surface", "speed_kmph", "one_way"
    )


def segments_by_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segments by road class, speed and whether that speed is a posted limit or a default."""
    value, unit = road_rules.first_speed_limit()
    speed = expr(f"{road_rules.speed_kmph(value, unit, 'class')} AS speed_kmph")
    grouped = _raw(spark, data_dir).groupBy(
        "class", speed, expr(f"{value} IS NOT NULL AS posted")
    )
    return grouped.agg(count("*").alias("segments"))


def one_way_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and one-way segments by road class."""
    one_way_count = expr(f"count_if({road_rules.one_way()}) AS one_way_segments")
    return (
        _raw(spark, data_dir)
        .groupBy("class")
        .agg(count("*").alias("segments"), one_way_count)
    )


def segment_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length (m), speed (km/h) and travel time (s) of each usable segment before splitting."""
    metrics = _read_usable_segments(spark, data_dir).selectExpr(
        "id",
        f"{length_metres('geometry.points')} AS length_m",
        f"{road_rules.speed_kmph(*road_rules.first_speed_limit(), 'class')} AS speed_kmph",
    )
    return metrics.withColumn(
        "seconds", expr(road_rules.travel_seconds("length_m", "speed_kmph"))
    )


def segment_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each usable segment at its connectors, so that pieces have connectors only at their endpoints."""
    return segments.split(_read_usable_segments(spark, data_dir)).selectExpr(
        "id",
        "piece_no",
        "connector_source",
        "connector_target",
        *describe_line("geometry.points"),
        *road_rules.attributes(),
    )


def network_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one vertex, with its ID and coordinates, for each connector of a drivable segment."""
    vertices = network.build_vertices(
        network.decode_drivable_roads(_raw(spark, data_dir))
    ).frame
    return vertices.select("connector_id", "vertex_id", "geometry.x", "geometry.y")


def network_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drivable edges of the full map with their ID, length, cost and reverse cost."""
    return network.derive_network(_raw(spark, data_dir)).edges.drop("geometry")


def build_city_network(
    spark: SparkSession,
    data_dir: str,
    extent: str = CITY_EXTENT,
    namespace: str | None = None,
) -> DataFrame:
    """Build and store the network for an extent, and return the stored edges."""
    namespace = namespace or create_scratch_namespace(spark, "roads")
    build_network(_raw(spark, data_dir), extent, namespace)
    return stored_network(spark, namespace).edges.drop("geometry")


def world_build_report(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Build and store the network for the full map, and return the number of rows written to each table."""
    row_counts = build_network(
        _raw(spark, data_dir),
        WORLD_EXTENT,
        namespace or create_scratch_namespace(spark, "roads"),
    )
    return spark.createDataFrame(
        list(row_counts.items()), "table_name string, rows_written bigint"
    )


def rebuild_after_interruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: build a city, interrupt a world build, then rerun it over the partial output.

    Returns each table's row count after the initial build and after the final build.
    """
    raw = _raw(spark, data_dir)
    namespace = create_scratch_namespace(spark, "roads")
    initial_counts = build_network(raw, CITY_EXTENT, namespace)
    for table, _ in build_stages(raw, WORLD_EXTENT, namespace):
        if table == "pieces":
            break
    build_network(raw, WORLD_EXTENT, namespace)
    counts = {
        table: spark.table(f"{namespace}.{table}").selectExpr(
            f"{initial_counts[table]}L AS first_rows", "count(*) AS final_rows"
        )
        for table in STAGES
    }
    return stack(counts, "stage")


def driving_time_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean speed and total driving time by road class, using the registered road rule SQL functions."""
    register_road_rules(spark)
    return spark.sql(
        """
        WITH limits AS (
            SELECT class, geometry, get(speed_limits, 0).max_speed AS posted FROM {usable}
        ), speeds AS (
            SELECT class, geometry, road_speed_kmph(posted.value, posted.unit, class) AS kmph FROM limits
        )
        SELECT class, count(*) AS segments, avg(kmph) AS mean_kmph,
               sum(road_travel_seconds(geometry, kmph)) AS total_seconds
        FROM speeds
        GROUP BY class""",
        usable=_read_usable_segments(spark, data_dir),
    )


def pieces_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segments by road class and piece count, using the registered ``split_segment`` table function."""
    raw = _raw(spark, data_dir).select(*road_rules.SEGMENT_COLUMNS)
    lines = decode_lines(repartition_small_scan(raw, "id"))
    register_splitter(spark, lines.schema)
    return spark.sql(
        f"""
        WITH tallies AS (
            SELECT piece.id, piece.class, 1 AS pieces, {planar_length("piece.geometry.points")} AS degrees
            FROM (SELECT struct(*) AS segment FROM {{lines}}), LATERAL split_segment(segment) piece
            UNION ALL
            SELECT id, class, 0, 0D FROM {{raw}}
        ), per_segment AS (
            SELECT class, int(sum(pieces)) AS piece_count, sum(degrees) AS degrees
            FROM tallies
            GROUP BY id, class
        )
        SELECT class, piece_count, count(*) AS segments, sum(degrees) AS planar_length
        FROM per_segment
        GROUP BY class, piece_count""",
        lines=lines,
        raw=raw,
    )


def network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the network by road class and surface, including the one-way and default-speed lengths."""
    roads = network.decode_drivable_roads(_raw(spark, data_dir))
    flagged_roads = roads.withColumn(
        "assumed", expr(f"{road_rules.first_speed_limit()[0]} IS NULL")
    )
    return (
        network.compute_piece_costs(segments.split(flagged_roads, carry=["assumed"]))
        .groupBy("class", "surface")
        .agg(
            count("*").alias("edges"),
            count_distinct("id").alias("segments"),
            expr("sum(length) / 1000 AS length_km"),
            expr("sum(if(one_way, length, 0D)) / 1000 AS one_way_km"),
            expr("sum(if(assumed, length, 0D)) / 1000 AS default_speed_km"),
            expr("sum(cost) / 3600 AS drive_hours"),
        )
    )


def connector_audit(
    spark: SparkSession, data_dir: str, tolerance_degrees: float = 0.00001
) -> DataFrame:
    """Return vertices whose ``map_connectors`` point is missing, invalid or offset by more than the tolerance."""
    vertices = network.resolve_connector_locations(
        network.decode_drivable_roads(_raw(spark, data_dir))
    )
    points = decode_points(read_table(spark, data_dir, "map_connectors"))
    problem = (
        when(col("status").isNull(), "missing")
        .when(col("status") != "valid", "bad_geometry")
        .when(col("offset_degrees") > tolerance_degrees, "displaced")
    )
    return (
        vertices.join(
            points.selectExpr("id AS connector_id", "status", "geometry AS point"),
            "connector_id",
            "left",
        )
        .withColumn(
            "offset_degrees", expr("hypot(point.x - geometry.x, point.y - geometry.y)")
        )
        .select("connector_id", problem.alias("problem"), "offset_degrees")
        .filter("problem IS NOT NULL")
    )


def source_and_sink_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vertices with zero in-degree or out-degree, which can make trips that snap to them unroutable.

    Only the topology is needed, so geometries are not split or measured.
    """
    roads = network.decode_drivable_roads(_raw(spark, data_dir))
    links = f"filter({road_rules.links()}, link -> link.source <> link.target)"
    zero_counts = "transform(connectors, entry -> struct(entry.connector_id AS connector_id, 0 AS arcs_in, 0 AS arcs_out))"
    endpoint_counts = f"""flatten(transform({links}, link -> array(
        struct(link.source AS connector_id, way_back AS arcs_in, 1 AS arcs_out),
        struct(link.target AS connector_id, 1 AS arcs_in, way_back AS arcs_out))))"""
    kind = "CASE WHEN arcs_in + arcs_out = 0 THEN 'isolated' WHEN arcs_out = 0 THEN 'no_exit' ELSE 'no_entry' END"
    return (
        roads.withColumn("way_back", expr(f"int(NOT {road_rules.one_way()})"))
        .selectExpr(f"inline(concat({zero_counts}, {endpoint_counts}))")
        .filter("connector_id IS NOT NULL")
        .groupBy("connector_id")
        .agg(F.sum("arcs_in").alias("arcs_in"), F.sum("arcs_out").alias("arcs_out"))
        .filter("arcs_in = 0 OR arcs_out = 0")
        .selectExpr("connector_id", f"{kind} AS kind", "arcs_in", "arcs_out")
    )


def network_components(
    spark: SparkSession, data_dir: str, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each vertex with its connected component. No route exists between different components."""
    roads = network.derive_network(_raw(spark, data_dir))
    labels = connected_components(
        checkpoint(roads.graph_edges().select("source", "target")), links_per_task
    )
    return name_components(roads.vertices, labels.lookup, "vertex_id", "connector_id")


def network_strong_components(
    spark: SparkSession, data_dir: str, cell_edges: int = CELL_EDGES
) -> DataFrame:
    """Label each vertex with its strongly connected component (SCC).

    A small SCC within a large connected component indicates an area that one-way roads prevent entering or leaving.
    """
    roads = network.derive_network(_raw(spark, data_dir))
    labels = strong_components(roads.graph_edges(), cell_edges)
    return name_components(roads.vertices, labels, "vertex_id", "connector_id")
