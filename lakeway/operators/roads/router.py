"""Batch routing for tables of trips and places on a road network."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit

from lakeway.functions import geojson
from lakeway.functions.geometry import make_point
from lakeway.operators.graph.cells import CELL_EDGES, CellGraph, partition_graph
from lakeway.operators.graph.guidance import add_landmarks_and_overlay
from lakeway.operators.graph.hierarchy import (
    ContractionHierarchy,
    build_hierarchy,
    compute_cost_matrix,
)
from lakeway.operators.graph.paths import path_costs, shortest_paths
from lakeway.operators.graph.search import MAX_PASSES, SearchOptions, least_costs
from lakeway.operators.graph.shortcuts import compute_pair_costs, compute_pair_paths
from lakeway.operators.nearest import SiteIndex
from lakeway.operators.roads.network import RoadNetwork
from lakeway.parallel import run_concurrently, task_count
from lakeway.workspace import MaterializedResult, checkpoint

TRIP_COLUMNS = ("trip_id", "origin_lon", "origin_lat", "dest_lon", "dest_lat")
# Minimum and maximum number of cost matrix origins expanded per task.
ORIGINS_PER_TASK = (16, 1_000)

# A heuristic bound that few trips exceed: five minutes plus the straight-line distance at 20 km/h (20,000 s/degree).
_COST_BOUND_SECONDS_SQL = """300 + 20000 * hypot(
    (source_point.x - target_point.x) * cos(radians(source_point.y)), source_point.y - target_point.y)"""


def build_vertex_index(vertices: DataFrame) -> SiteIndex:
    """Build an index that snaps points to ``vertex_id`` and ``connector_id``; ties go to the smallest connector ID."""
    return SiteIndex.build(vertices, "vertex_id", "connector_id")


def explode_trip_endpoints(trips: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Deduplicate trips by ``trip_id`` and explode each into an origin row and a destination row.

    Returns ``trip_id``, the ``carry`` columns, ``trip_end`` and a ``geometry`` that is null for invalid coordinates.
    """
    endpoints_sql = f"""array(
        struct('origin' AS trip_end, {make_point("origin_lon", "origin_lat")} AS geometry),
        struct('destination' AS trip_end, {make_point("dest_lon", "dest_lat")} AS geometry))"""
    distinct_trips = trips.select(*TRIP_COLUMNS, *carry).dropDuplicates(["trip_id"])
    return distinct_trips.selectExpr("trip_id", *carry, f"inline({endpoints_sql})")


class Router:
    """Runs routing queries on one network, which it preprocesses once.

    ``trips`` have the ``TRIP_COLUMNS``; rows with the same ``trip_id`` are retries and are deduplicated. ``places``
    have a unique ``id`` and a point ``geometry``. Points snap to the nearest vertex, with no distance limit. A trip
    has no route if an endpoint has invalid coordinates, both endpoints snap to the same vertex, or no path exists.
    A search that does not converge within ``max_passes`` raises ``SearchNotConvergedError``.

    A ``guided`` router precomputes costs from a few landmarks for goal-directed search. A ``contracted`` router
    routes trips on a contraction hierarchy, which works best for long trips. ``prepared.open_router`` returns
    such a router with its preprocessing loaded from storage.
    """

    def __init__(
        self,
        network: RoadNetwork,
        cell_edges: int = CELL_EDGES,
        max_passes: int = MAX_PASSES,
        guided: bool = False,
        contracted: bool = False,
    ):
        self.network = network
        self._spark = network.edges.sparkSession
        self._cell_edges = cell_edges
        self._max_passes = max_passes
        self._guided = guided
        self._contracted = contracted

    @cached_property
    def index(self) -> SiteIndex:
        """The spatial index used to snap points to vertices."""
        return build_vertex_index(self.network.vertices)

    @cached_property
    def graph(self) -> CellGraph:
        """The search graph, partitioned into cells."""
        graph = partition_graph(self.network.graph_edges(), self._cell_edges)
        return (
            add_landmarks_and_overlay(graph, self.network.positions(), self._max_passes)
            if self._guided
            else graph
        )

    @cached_property
    def hierarchy(self) -> ContractionHierarchy:
        """The contraction hierarchy, whose shortcuts let long-distance searches skip intermediate roads."""
        return build_hierarchy(self.network.graph_edges(), self._cell_edges)

    def _snap_trips(self, trips: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Snap each trip to a ``source`` and a ``target`` vertex, each with its connector and point.

        The graph or hierarchy is built concurrently.
        """

        def snap() -> DataFrame:
            endpoints = self.index.nearest(
                explode_trip_endpoints(trips, carry), ["trip_id", *carry, "trip_end"]
            )
            pivot_exprs = [
                expr(
                    f"max({column}) FILTER (WHERE trip_end = '{trip_end}') AS {prefix}{suffix}"
                )
                for trip_end, prefix in (
                    ("origin", "source"),
                    ("destination", "target"),
                )
                for column, suffix in (
                    ("vertex_id", ""),
                    ("connector_id", "_connector"),
                    ("point", "_point"),
                )
            ]
            by_trip = endpoints.groupBy("trip_id", *carry).agg(*pivot_exprs)
            return checkpoint(
                by_trip.withColumn("guess", expr(_COST_BOUND_SECONDS_SQL))
            ).frame

        return run_concurrently(
            self._spark,
            [snap, lambda: self.hierarchy if self._contracted else self.graph],
        )[0]

    def _snap_places(self, *tables: DataFrame) -> list[MaterializedResult]:
        """Snap each table of places, returning ``id`` and the nearest ``vertex``. Unmatched places are dropped."""
        index = self.index

        def snap(places: DataFrame) -> MaterializedResult:
            return checkpoint(
                index.nearest(places, ["id"])
                .selectExpr("id", "vertex_id AS vertex")
                .dropna()
            )

        return run_concurrently(
            self._spark, [partial(snap, places) for places in tables]
        )

    def travel_times(self, trips: DataFrame, slack: float = 0.0) -> DataFrame:
        """Return each trip's snapped connectors and points, and its ``seconds``, which is null if there is no route.

        ``slack`` allows times up to ``1 + slack`` times the optimum, in exchange for a smaller search space.
        """
        snapped = self._snap_trips(trips)
        options = SearchOptions(slack, self._max_passes)
        if self._contracted:
            costs = compute_pair_costs(self.hierarchy, snapped, self._max_passes)
        else:
            costs = path_costs(self.graph, snapped, options)
        return snapped.join(costs, ["source", "target"], "left").selectExpr(
            "trip_id",
            "source_connector",
            "target_connector",
            "source_point",
            "target_point",
            "cost AS seconds",
        )

    def boxed_travel_times(self, trips: DataFrame, margin_degrees: float) -> DataFrame:
        """Return each trip's minimum ``seconds`` using only vertices in its endpoints' bounding box plus a margin."""
        if not margin_degrees >= 0:
            raise ValueError("The margin must not be negative.")
        snapped = self._snap_trips(trips)
        positions = checkpoint(self.network.positions())
        bounded = snapped.drop("guess")
        for axis in "xy":
            coords = f"source_point.{axis}", f"target_point.{axis}"
            bounds = {
                f"{axis}min": least(*coords) - margin_degrees,
                f"{axis}max": greatest(*coords) + margin_degrees,
            }
            bounded = bounded.withColumns(bounds)
        costs = path_costs(
            self.graph.annotated(positions.lookup),
            bounded,
            SearchOptions(max_passes=self._max_passes),
        )
        return snapped.join(costs, ["source", "target"], "left").selectExpr(
            "trip_id", "cost AS seconds"
        )

    def _paths(self, snapped: DataFrame) -> DataFrame:
        if self._contracted:
            return compute_pair_paths(self.hierarchy, snapped, self._max_passes)
        return shortest_paths(self.graph, snapped, self._max_passes)

    def _steps(self, snapped: DataFrame) -> DataFrame:
        """Return one row per path step for each distinct source-target pair."""
        return (
            self._paths(snapped)
            .selectExpr(
                "source",
                "target",
                "cost AS route_cost",
                "posexplode(steps) AS (position, step)",
            )
            .selectExpr(
                "source", "target", "route_cost", "position + 1 AS path_seq", "step.*"
            )
        )

    def directions(self, trips: DataFrame) -> DataFrame:
        """Return one row per vertex on each routed trip's path, with the next edge and the cumulative cost."""
        snapped = self._snap_trips(trips)
        edges = self.network.edges.selectExpr(
            "edge_id AS edge",
            "id AS segment_id",
            "piece_no",
            "source_vertex_id",
            "connector_source",
            "connector_target",
        )
        connector_sql = """CASE WHEN edge IS NULL THEN target_connector
            WHEN vertex = source_vertex_id THEN connector_source ELSE connector_target END"""
        return (
            self._steps(snapped)
            .join(edges, "edge", "left")
            .join(snapped, ["source", "target"])
            .selectExpr(
                "trip_id",
                "path_seq",
                f"{connector_sql} AS connector_id",
                "segment_id",
                "piece_no",
                "cost",
                "agg_cost",
                "route_cost",
            )
        )

    def routes(self, trips: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return each trip's ``carry`` columns, both connectors, ``seconds`` and ordered edges as ``geojson``."""
        snapped = self._snap_trips(trips, carry)
        steps = checkpoint(
            self._steps(snapped).select(
                "source", "target", "route_cost", "path_seq", "edge"
            )
        ).frame
        # Serialize each traversed edge once, however many routes use it.
        edge_geometries = (
            self.network.edges.selectExpr("edge_id AS edge", "geometry.points")
            .join(steps.select("edge").distinct(), "edge", "left_semi")
            .selectExpr("edge", f"{geojson.line_coordinates('points')} AS member")
        )
        routes = (
            steps.join(checkpoint(edge_geometries).lookup, "edge")
            # The third grouping key forces a separate shuffle for the join below, so skewed pairs can be split.
            .groupBy("source", "target", col("route_cost").alias("seconds"))
            .agg(
                expr(
                    "sort_array(collect_list(struct(path_seq, member))).member AS members"
                )
            )
            .withColumn("geojson", expr(geojson.lines_json("members")))
        )
        return snapped.join(routes, ["source", "target"], "left").select(
            "trip_id",
            *carry,
            "source_connector",
            "target_connector",
            "seconds",
            "geojson",
        )

    def route(
        self, origin: tuple[float, float], destination: tuple[float, float]
    ) -> DataFrame:
        """Route between two (longitude, latitude) points.

        Returns one row with both connectors, ``seconds`` and ``geojson``.
        """
        coordinates = (lit(value).cast("double") for value in (*origin, *destination))
        trip = (
            self._spark.range(0, 1, numPartitions=1)
            .select("id", *coordinates)
            .toDF(*TRIP_COLUMNS)
        )
        return self.routes(trip).drop("trip_id")

    def edge_load(self, trips: DataFrame) -> DataFrame:
        """Count ``forward_trips`` and ``backward_trips`` on every edge, assuming all trips take their fastest route."""
        snapped = self._snap_trips(trips)
        demand = snapped.groupBy("source", "target").agg(count("*").alias("trips"))
        # An edge has only two endpoints, so comparing their vertex IDs identifies the direction of travel.
        traversals_sql = """transform(slice(steps, 2, size(steps)), (next, before) ->
            struct(steps[before].edge AS edge_id, steps[before].vertex < next.vertex AS upward))"""
        trip_counts = (
            self._paths(snapped)
            .join(demand, ["source", "target"])
            .selectExpr("trips", f"inline({traversals_sql})")
            .groupBy("edge_id")
            .agg(
                expr("sum(if(upward, trips, 0)) AS up"),
                expr("sum(if(upward, 0, trips)) AS down"),
            )
        )
        return self.network.edges.join(trip_counts, "edge_id", "left").selectExpr(
            *self.network.edges.columns,
            "coalesce(if(source_vertex_id < target_vertex_id, up, down), 0) AS forward_trips",
            "coalesce(if(source_vertex_id < target_vertex_id, down, up), 0) AS backward_trips",
        )

    def cost_matrix(self, origins: DataFrame, destinations: DataFrame) -> DataFrame:
        """Return ``origin_id``, ``destination_id`` and ``seconds`` for each reachable pair of places.

        Pairs are produced where the forward and backward searches meet, so unreachable pairs are never generated.
        """
        (sources, targets), hierarchy = run_concurrently(
            self._spark,
            [lambda: self._snap_places(origins, destinations), lambda: self.hierarchy],
        )
        return (
            compute_cost_matrix(
                hierarchy,
                sources.frame.select("vertex"),
                targets.frame.select("vertex"),
                self._max_passes,
            )
            .join(sources.lookup.toDF("origin_id", "source"), "source")
            # Many origins and destinations may share a vertex pair; repartition to spread the join fan-out over tasks.
            .repartition(
                task_count(self._spark, sources.rows, *ORIGINS_PER_TASK), "origin_id"
            )
            .join(targets.lookup.toDF("destination_id", "target"), "target")
            .selectExpr("origin_id", "destination_id", "cost AS seconds")
        )

    def service_areas(self, places: DataFrame, max_seconds: float) -> DataFrame:
        """Return ``place_id``, ``connector_id`` and ``seconds`` for each vertex within ``max_seconds`` of a place."""
        (sources,), graph = run_concurrently(
            self._spark, [lambda: self._snap_places(places), lambda: self.graph]
        )
        return (
            least_costs(
                graph,
                _build_search_seeds(sources.frame),
                max_cost=max_seconds,
                max_passes=self._max_passes,
            )
            .join(
                self.network.vertices.selectExpr("vertex_id AS vertex", "connector_id"),
                "vertex",
            )
            .join(sources.lookup.toDF("place_id", "search"), "search")
            .selectExpr("place_id", "connector_id", "cost AS seconds")
        )

    def nearest_facility(self, places: DataFrame) -> DataFrame:
        """Return each vertex's nearest ``place_id`` by travel time and the ``seconds``, or nulls if none is reachable.

        This runs a single multi-source search from all places on the reversed graph.
        """
        (targets,), graph = run_concurrently(
            self._spark, [lambda: self._snap_places(places), lambda: self.graph]
        )
        facilities = checkpoint(targets.frame.groupBy("vertex").agg(F.min("id")))
        seeds = facilities.frame.selectExpr(
            "0L AS search", "vertex", "0D AS cost", "vertex AS origin"
        )
        facility_costs = least_costs(
            graph.mirrored(), seeds, max_passes=self._max_passes
        ).join(facilities.lookup.toDF("origin", "place_id"), "origin")
        return (
            self.network.vertices.withColumnRenamed("vertex_id", "vertex")
            .join(facility_costs, "vertex", "left")
            .selectExpr("connector_id", "place_id", "cost AS seconds")
        )


def _build_search_seeds(snapped: DataFrame) -> DataFrame:
    return snapped.selectExpr(
        "vertex AS search", "vertex", "0D AS cost", "vertex AS origin"
    ).distinct()
