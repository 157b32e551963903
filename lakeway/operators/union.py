"""Union each group's lines into one geometry. See ``noding`` for splitting lines at intersections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from lakeway.functions import geojson
from lakeway.functions.geometry import bind, envelope


def union_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and return the ``line_count``, bounds and ``geojson`` of deduplicated lines.

    A line and its reverse count as duplicates. Deduplication runs first, in a shuffle keyed by line, so the
    task that concatenates a group's GeoJSON receives only the text that appears in the output.
    """
    forward_sql = geojson.json_array("texts")
    reversed_sql = geojson.json_array("reverse(texts)")
    canonical_line_sql = bind(
        "texts",
        geojson.positions("geometry.points"),
        f"least({forward_sql}, {reversed_sql})",
    )
    bounds_aggs = [
        expr(f"{bound[1:]}({bound}) AS {bound}")
        for bound in ("xmin", "xmax", "ymin", "ymax")
    ]
    return (
        lines.selectExpr(
            *keys,
            f"{canonical_line_sql} AS member",
            f"inline(array({envelope('geometry.points')}))",
        )
        .groupBy(*keys, "member")
        .agg(count("*").alias("copies"), *bounds_aggs)
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("line_count"),
            *bounds_aggs,
            expr("sort_array(collect_list(member)) AS members"),
        )
        .withColumn("geojson", expr(geojson.lines_json("members")))
        .drop("members")
    )
