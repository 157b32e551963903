"""Line noding: the geometric union of each group's lines, split at intersections and with overlaps deduplicated.

Coordinates are snapped to a grid of 10^-9 degrees, the precision of the GeoJSON output. All tests for
touching, crossing and overlap then use exact integer arithmetic, and only crossing points are rounded.
Throughout, a leg is the straight line segment from a point ``a`` to a point ``b``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    greatest,
    lag,
    least,
    monotonically_increasing_id,
    struct,
)

from lakeway.functions.geometry import make_line, map_legs
from lakeway.workspace import MaterializedResult, checkpoint, write_scratch

UNITS_PER_DEGREE = 10**9
LEGS_PER_TILE = 64
# Maximum number of subdivisions of an oversized tile, per axis and iteration.
_MAX_SPLIT = 256


def node_lines(
    lines: DataFrame, keys: Sequence[str], legs_per_tile: int = LEGS_PER_TILE
) -> DataFrame:
    """Return one row per line of the union, with the group's ``keys``, ``id``, ``part_no`` and ``geometry``.

    ``lines`` must have a unique ``id``. Each output line is part of the input line with that id and keeps its
    direction; overlaps are assigned to the smallest id. Output lines meet only at their endpoints, and
    zero-length lines are dropped. No step holds a whole group in memory.
    """
    legs = checkpoint(
        _deduplicate_legs(_explode_legs(lines, keys)).withColumn(
            "leg", monotonically_increasing_id()
        )
    ).frame
    split_points = _cuts(_find_candidate_pairs(_tiles(legs, legs_per_tile)))
    pieces = checkpoint(_deduplicate_legs(_split_legs(legs, split_points))).frame
    return _merge_pieces(pieces).select("keys.*", "id", "part_no", "geometry")


def _consecutive_pairs_sql(points: str) -> str:
    return map_legs(points, "struct(leg_start AS a, leg_end AS b)")


def _explode_legs(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    grid_coords_sql = ", ".join(
        f"bigint(rint(p.{axis} * {UNITS_PER_DEGREE})) AS {axis}" for axis in "xy"
    )
    points = expr(
        f"transform(geometry.points, p -> struct({grid_coords_sql})) AS points"
    )
    return (
        lines.select(struct(*keys).alias("keys"), "id", points)
        .selectExpr(
            "keys",
            "id",
            f"posexplode({_consecutive_pairs_sql('points')}) AS (leg_no, ends)",
        )
        .selectExpr("keys", "id", "leg_no", "0 AS piece_no", "ends.*")
    )


def _deduplicate_legs(legs: DataFrame) -> DataFrame:
    """Deduplicate each group's legs by their endpoints, ignoring direction, and drop zero-length legs."""
    return (
        legs.filter("a <> b")
        .groupBy("keys", least("a", "b"), greatest("a", "b"))
        .agg(expr("min(struct(id, leg_no, piece_no, a, b)) AS first"))
        .select("keys", "first.*")
    )


def _tiles(legs: DataFrame, legs_per_tile: int) -> DataFrame:
    """Partition legs into tiles so that any two intersecting legs share one. Each group starts as a single tile.

    Each row has the leg's bounding box clipped to its tile, and ``blocks``, the tile's number of join blocks.
    """
    pending = legs.selectExpr(
        "leg",
        "a",
        "b",
        "keys",
        "xxhash64(keys) AS tile",
        "least(a.x, b.x) AS xmin",
        "greatest(a.x, b.x) AS xmax",
        "least(a.y, b.y) AS ymin",
        "greatest(a.y, b.y) AS ymax",
    )
    finished = []
    while True:
        plans = _plan_tiles(pending, legs_per_tile)
        planned = pending.join(plans.lookup, "tile")
        finished.append(
            planned.filter("NOT crowded").select(*pending.columns, "blocks")
        )
        if not plans.metrics["crowded_tiles"]:
            return reduce(DataFrame.unionByName, finished)
        pending = write_scratch(_subdivide_tiles(planned.filter("crowded"))).frame


def _plan_tiles(legs: DataFrame, legs_per_tile: int) -> MaterializedResult:
    """Decide which tiles to subdivide, and the subtile size ``step``.

    The step exceeds the average leg size, since smaller subtiles would only replicate the legs.
    """
    span = "greatest(max(xmax) - min(xmin), max(ymax) - min(ymin))"
    avg_leg_size = "avg(greatest(xmax - xmin, ymax - ymin))"
    step = (
        f"1 + bigint(greatest({avg_leg_size}, {span} / least(count(*), {_MAX_SPLIT})))"
    )
    plans = legs.groupBy("tile").agg(
        F.min("xmin").alias("x0"),
        F.min("ymin").alias("y0"),
        expr(f"{step} AS step"),
        expr(f"count(*) > {legs_per_tile} AND {span} >= 2 * ({step}) AS crowded"),
        expr(f"int(ceil(count(*) / {legs_per_tile})) AS blocks"),
    )
    return checkpoint(plans, crowded_tiles=count_if("crowded"))


def _subdivide_tiles(legs: DataFrame) -> DataFrame:
    """Assign legs to subtiles, splitting each bounding box into grid columns clipped to the leg's y range in each.

    A long diagonal is thus replicated only to the tiles it crosses. A one-unit margin absorbs rounding error.
    """
    y_values_sql = ", ".join(
        f"a.y + try_divide(double(b.y - a.y) * ({x} - a.x), b.x - a.x)"
        for x in ("xmin", "xmax")
    )
    return (
        legs.withColumn(
            "i", expr("explode(sequence((xmin - x0) DIV step, (xmax - x0) DIV step))")
        )
        .withColumn("xmin", expr("greatest(xmin, x0 + i * step)"))
        .withColumn("xmax", expr("least(xmax, x0 + (i + 1) * step)"))
        .withColumn("ymin", expr(f"greatest(ymin, floor(least({y_values_sql})) - 1)"))
        .withColumn("ymax", expr(f"least(ymax, ceil(greatest({y_values_sql})) + 1)"))
        .filter("ymin <= ymax")
        .withColumn(
            "j", expr("explode(sequence((ymin - y0) DIV step, (ymax - y0) DIV step))")
        )
        .selectExpr(
            "leg",
            "a",
            "b",
            "keys",
            "xxhash64(tile, i, j) AS tile",
            "xmin",
            "xmax",
            "greatest(ymin, y0 + j * step) AS ymin",
            "least(ymax, y0 + (j + 1) * step) AS ymax",
        )
    )


def _find_candidate_pairs(tiles: DataFrame) -> DataFrame:
    """Return the pairs of legs ``a``-``b`` and ``c``-``d`` whose bounding boxes overlap.

    To limit skew, a tile with many overlapping legs is self-joined block by block across tasks.
    """
    own_block = expr("pmod(hash(leg), blocks)")
    all_blocks = expr("explode(sequence(0, blocks - 1))")
    left = (
        tiles.withColumn("left_block", own_block)
        .withColumn("right_block", all_blocks)
        .alias("l")
    )
    right = (
        tiles.withColumn("right_block", own_block)
        .withColumn("left_block", all_blocks)
        .alias("r")
    )
    return (
        left.join(right.hint("merge"), ["tile", "left_block", "right_block"])
        .filter("l.leg < r.leg AND l.keys = r.keys")
        .filter(
            "l.xmin <= r.xmax AND r.xmin <= l.xmax AND l.ymin <= r.ymax AND r.ymin <= l.ymax"
        )
        .selectExpr(
            "l.leg AS first", "l.a", "l.b", "r.leg AS second", "r.a AS c", "r.b AS d"
        )
    )


def _side(point: str, start: str, end: str) -> str:
    """Return SQL for the orientation test: a cross product whose sign gives the side of a leg that a point is on.

    The result is exactly zero for collinear points.
    """

    def delta_sql(target: str, axis: str) -> str:
        return f"CAST({target}.{axis} - {start}.{axis} AS decimal(12,0))"

    cross_product = f"{delta_sql(end, 'x')} * {delta_sql(point, 'y')} - {delta_sql(end, 'y')} * {delta_sql(point, 'x')}"
    return f"double({cross_product}) AS {point}_side"


def _cuts(pairs: DataFrame) -> DataFrame:
    """Return the split points: each ``leg`` and ``point`` where another leg crosses it or ends on it."""
    orientations, candidates = [], []
    for leg, (start, end), other_endpoints in (
        ("first", "ab", "cd"),
        ("second", "cd", "ab"),
    ):
        candidates.append(f"struct({leg} AS leg, crossing AS point)")
        for point in other_endpoints:
            orientations.append(_side(point, start, end))
            touches = f"{point}_side = 0 AND {point} > least({start}, {end}) AND {point} < greatest({start}, {end})"
            candidates.append(
                f"struct({leg} AS leg, if({touches}, {point}, NULL) AS point)"
            )

    crossing_sql = ", ".join(
        f"a.{axis} + floor((b.{axis} - a.{axis}) * a_side / (a_side - b_side) + 0.5D) AS {axis}"
        for axis in "xy"
    )
    return (
        pairs.selectExpr("*", *orientations)
        .withColumn(
            "crossing",
            expr(
                f"if(a_side * b_side < 0 AND c_side * d_side < 0, struct({crossing_sql}), NULL)"
            ),
        )
        .selectExpr(f"inline(array({', '.join(candidates)}))")
        .filter("point IS NOT NULL")
    )


def _split_legs(legs: DataFrame, split_points: DataFrame) -> DataFrame:
    distances_sql = "transform(coalesce(cuts, array()), p -> struct(abs(p.x - a.x) + abs(p.y - a.y) AS along, p AS point))"
    return (
        legs.join(
            split_points.groupBy("leg").agg(collect_set("point").alias("cuts")),
            "leg",
            "left",
        )
        .withColumn(
            "stops",
            expr(f"concat(array(a), sort_array({distances_sql}).point, array(b))"),
        )
        .selectExpr(
            "keys",
            "id",
            "leg_no",
            f"posexplode({_consecutive_pairs_sql('stops')}) AS (piece_no, ends)",
        )
        .select("keys", "id", "leg_no", "piece_no", "ends.*")
    )


def _merge_pieces(pieces: DataFrame) -> DataFrame:
    """Merge consecutive pieces of each line, starting a new part at gaps and wherever more than two pieces meet."""
    node_degrees = (
        pieces.selectExpr("keys", "explode(array(a, b)) AS a")
        .groupBy("keys", "a")
        .count()
    )
    junctions = checkpoint(node_degrees.filter("count > 2"))
    line_window = Window.partitionBy("id").orderBy("leg_no", "piece_no")
    follows_gap = ~col("a").eqNullSafe(lag("b").over(line_window))
    lon_lat_sql = (
        f"struct(p.x / {UNITS_PER_DEGREE} AS x, p.y / {UNITS_PER_DEGREE} AS y)"
    )
    return (
        pieces.join(junctions.lookup, ["keys", "a"], "left")
        .withColumn("breaks", col("count").isNotNull() | follows_gap)
        .withColumn("part_no", count_if("breaks").over(line_window).cast("int"))
        .groupBy("id", "part_no", "keys")
        .agg(expr("sort_array(collect_list(struct(leg_no, piece_no, a, b))) AS chain"))
        .withColumn(
            "geometry",
            expr(
                make_line(
                    f"transform(array_prepend(chain.b, chain[0].a), p -> {lon_lat_sql})"
                )
            ),
        )
    )
