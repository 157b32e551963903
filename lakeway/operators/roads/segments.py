"""Validate, flatten and split map segments. All transformations are row-level and need no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lakeway.functions import road_rules
from lakeway.functions.geometry import interpolate_points
from lakeway.operators.features import decode_lines
from lakeway.workspace import checkpoint


def _attribute_columns() -> list[str]:
    return [f"{sql} AS {name}" for name, sql in road_rules.attributes().items()]


def filter_drivable(
    df: DataFrame, classes: Sequence[str] = road_rules.DRIVABLE_CLASSES
) -> DataFrame:
    """Filter segments or pieces to the road classes used for car routing."""
    return df.filter(col("class").isin(*classes))


def flatten(segments: DataFrame) -> DataFrame:
    """Return each segment's id, class, subclass, surface, speed, name and one-way flag."""
    return segments.selectExpr("id", *_attribute_columns())


def usable(segments: DataFrame) -> DataFrame:
    """Decode raw segments and return those valid for splitting and cost calculation."""
    return (
        decode_lines(segments)
        .drop("status")
        .filter(f"{road_rules.rejection_reason()} IS NULL")
    )


def unusable(segments: DataFrame) -> DataFrame:
    """Return invalid segments with their original columns unchanged and a rejection ``reason``."""
    return _filter_rejected(_validate_segments(segments))


def split_by_validity(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``usable`` and ``unusable`` segments, checkpointing so geometry is decoded only once."""
    validated_df = checkpoint(_validate_segments(segments)).frame
    return validated_df.filter("reason IS NULL").drop(
        "_raw", "reason"
    ), _filter_rejected(validated_df)


def _validate_segments(segments: DataFrame) -> DataFrame:
    decoded_df = decode_lines(segments.withColumn("_raw", col("geometry"))).drop(
        "status"
    )
    validated_df = decoded_df.withColumn("reason", expr(road_rules.rejection_reason()))
    return validated_df.withColumn("_raw", expr("if(reason IS NULL, NULL, _raw)"))


def _filter_rejected(validated_df: DataFrame) -> DataFrame:
    return (
        validated_df.filter("reason IS NOT NULL")
        .withColumn("geometry", col("_raw"))
        .drop("_raw")
    )


def split(valid_segments: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per piece between consecutive connectors, with road attributes and the ``carry`` columns."""
    return valid_segments.selectExpr(
        "id", f"inline({road_rules.pieces()})", *_attribute_columns(), *carry
    )


def locate_connectors(lines: DataFrame) -> DataFrame:
    """Explode the connectors of decoded segments into rows of id, entry_no, connector_id, at, x and y.

    ``x`` and ``y`` are null where ``at`` is not a fraction from 0 to 1.
    """
    points_sql = interpolate_points("geometry.points", "connectors.`at`")
    entries_sql = f"""zip_with(connectors, {points_sql}, (entry, spot) -> named_struct(
        'connector_id', entry.connector_id, 'at', entry.`at`, 'x', spot.x, 'y', spot.y))"""
    exploded_df = lines.selectExpr(
        "id", f"posexplode({entries_sql}) AS (entry_index, entry)"
    )
    return exploded_df.selectExpr("id", "entry_index + 1 AS entry_no", "entry.*")
