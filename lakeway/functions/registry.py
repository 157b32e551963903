"""Register the road rules as SQL functions. Spark inlines them, so they add no overhead over the DataFrame jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lakeway.functions import road_rules
from lakeway.functions.geodesy import length_metres
from lakeway.functions.geometry import LINE_TYPE
from lakeway.functions.wkb import line_decoder

_PIECE_COLUMNS = f"""
    id string, piece_no int, connector_source string, connector_target string, geometry {LINE_TYPE},
    class string, subclass string, surface string, speed_kmph float, primary_name string, one_way boolean"""


def register_road_rules(spark: SparkSession) -> None:
    """Register these functions in the session, replacing any existing definitions:

    * ``road_speed_kmph(speed, unit, class)``: the speed limit in km/h, or the road class default.
    * ``road_travel_seconds(line, kmph)``: the travel time along a line.
    * ``decode_line(wkb)``: a struct with the ``status`` and the decoded line as ``geometry``.
    """
    spark.udf.register("decode_line", line_decoder())
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION road_speed_kmph(speed double, unit string, class string)
        RETURNS double RETURN {road_rules.speed_kmph("speed", "unit", "class")}""")
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION road_travel_seconds(line {LINE_TYPE}, kmph double)
        RETURNS double RETURN {road_rules.travel_seconds(length_metres("line.points"), "kmph")}"""
    )


def register_splitter(spark: SparkSession, segment_schema: StructType) -> None:
    """Register the table function ``split_segment(segment)``, replacing any existing definition.

    It takes a struct matching ``segment_schema``, with decoded geometry, and returns one row per piece,
    or no rows if the segment is invalid::

        SELECT piece.* FROM (SELECT struct(*) AS segment FROM lines), LATERAL split_segment(segment) piece

    To keep segments without pieces, use ``LEFT JOIN LATERAL ... ON true``. Without the ``ON`` clause,
    Spark 4.1 treats an outer join to any generator as an inner join.
    """
    prefix = "segment."
    attribute_fields = ", ".join(
        f"'{name}', {sql}" for name, sql in road_rules.attributes(prefix).items()
    )
    pieces = f"""transform({road_rules.pieces(prefix)}, piece -> named_struct(
        'id', {prefix}id, 'piece_no', piece.piece_no, 'connector_source', piece.connector_source,
        'connector_target', piece.connector_target, 'geometry', piece.geometry, {attribute_fields}))"""
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION split_segment(segment struct<{segment_schema.toNullable().toDDL()}>)
        RETURNS TABLE ({_PIECE_COLUMNS})
        RETURN SELECT * FROM inline(if({road_rules.rejection_reason(prefix)} IS NULL, {pieces}, NULL))"""
    )
