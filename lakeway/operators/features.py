"""Ingest tables of map features and filter them by extent."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnan, lit

from lakeway.functions import wkb, wkt
from lakeway.functions.geometry import bind, make_line, is_valid_lon_lat


def _with_geometry(features: DataFrame, decoded: Column) -> DataFrame:
    columns = {"geometry": col("_decoded.geometry"), "status": col("_decoded.status")}
    return (
        features.withColumn("_decoded", decoded).withColumns(columns).drop("_decoded")
    )


def decode_lines(features: DataFrame) -> DataFrame:
    """Decode the WKB ``geometry`` to a line and add ``status``. The line is null unless the status is ``valid``."""
    return _with_geometry(features, wkb.line_decoder()("geometry"))


def decode_points(features: DataFrame) -> DataFrame:
    """Decode the WKB ``geometry`` to a point and add ``status``. The point is null unless the status is ``valid``."""
    return _with_geometry(features, wkb.point_decoder()("geometry"))


def parse_wkt_lines(features: DataFrame) -> DataFrame:
    """Like ``decode_lines``, for a ``geometry`` column of well-known text (WKT)."""
    in_range = f"forall(parsed, point -> {is_valid_lon_lat('point.x', 'point.y')})"
    result_expr = f"""CASE
        WHEN geometry IS NULL THEN named_struct('status', 'missing', 'geometry', NULL)
        WHEN parsed IS NULL THEN named_struct('status', 'malformed', 'geometry', NULL)
        WHEN {in_range} THEN named_struct('status', 'valid', 'geometry', {make_line("parsed")})
        ELSE named_struct('status', 'out_of_range', 'geometry', NULL)
    END"""
    # Catalyst does not inline generators, so each string is parsed once however often the result is referenced.
    decoded = expr(
        f"explode(array({bind('parsed', wkt.parse_line('geometry'), result_expr)}))"
    )
    return _with_geometry(features, decoded)


def filter_valid(decoded: DataFrame) -> DataFrame:
    """Filter a decoded table to its valid features and drop the ``status`` column."""
    return decoded.filter("status = 'valid'").drop("status")


def valid_lines(features: DataFrame) -> DataFrame:
    """Decode WKB features and keep the lines with valid longitudes and latitudes."""
    return filter_valid(decode_lines(features))


def valid_points(features: DataFrame) -> DataFrame:
    """Decode WKB features and keep the points with a valid longitude and latitude."""
    return filter_valid(decode_points(features))


def set_srid(features: DataFrame, srid: int) -> DataFrame:
    """Set the SRID of a decoded ``geometry`` without reprojecting it."""
    return features.withColumn("geometry", col("geometry").withField("srid", lit(srid)))


@dataclass(frozen=True)
class Extent:
    """A longitude/latitude bounding box with inclusive bounds."""

    xmin: float
    xmax: float
    ymin: float
    ymax: float

    @classmethod
    def from_wkt(cls, text: str) -> Extent:
        """Return the envelope of any 2D WKT geometry. A diagonal line is the shortest way to specify an extent."""
        match = re.fullmatch(r"\s*[A-Za-z]+\s*(\(.*\))\s*", text, re.DOTALL)
        items = re.split(r"[A-Za-z]*\s*\(|[),]", match[1]) if match else []
        pairs = [
            re.fullmatch(rf"({wkt.NUMBER})\s+({wkt.NUMBER})", item.strip())
            for item in items
            if item.strip()
        ]
        if not pairs or not all(pairs):
            raise ValueError(f"Not the text of a two-dimensional geometry: {text!r}")
        xs = [float(pair[1]) for pair in pairs]
        ys = [float(pair[2]) for pair in pairs]
        return cls(min(xs), max(xs), min(ys), max(ys))


def filter_within_extent(features: DataFrame, extent: Extent) -> DataFrame:
    """Keep features whose stored ``bbox`` is fully within ``extent``. The predicate is pushed down to the scan."""
    return features.filter(
        (col("bbox.xmin") >= float(extent.xmin))
        & (col("bbox.xmax") <= float(extent.xmax))
        & (col("bbox.ymin") >= float(extent.ymin))
        & (col("bbox.ymax") <= float(extent.ymax))
        # Spark orders NaN above every number, so it would pass a lower bound.
        & ~(isnan("bbox.xmin") | isnan("bbox.ymin"))
    )
