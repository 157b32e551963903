"""Reports on the contents of the nested map tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    try_element_at,
)

from lakeway.functions.nested import list_length, row_json
from lakeway.operators.numbering import number_rows
from lakeway.sources.tables import read_table

SEGMENT_LISTS = ("connectors", "road_surface", "speed_limits", "access_restrictions")


def segments_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each segment as a JSON document with its full nested structure."""
    return read_table(spark, data_dir, "map_segments").select(
        "id", row_json().alias("row_json")
    )


LIST_LENGTH_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS list_name, nullif(len({name}), 0)::INT AS list_length, count(*) AS segments
        FROM map_segments GROUP BY ALL"""
    for name in SEGMENT_LISTS
)


def list_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile segment array lengths to show how much data is lost by taking only the first element."""
    return (
        read_table(spark, data_dir, "map_segments")
        .select(*(list_length(name).alias(name) for name in SEGMENT_LISTS))
        .unpivot([], list(SEGMENT_LISTS), "list_name", "list_length")
        .groupBy("list_name", "list_length")
        .agg(count("*").alias("segments"))
    )


CONNECTOR_NUMBERS_SQL = """
    SELECT entry.connector_id, row_number() OVER (ORDER BY entry.connector_id) AS connector_no, count(*) AS uses
    FROM (SELECT unnest(connectors) AS entry FROM map_segments)
    WHERE entry.connector_id IS NOT NULL
    GROUP BY entry.connector_id"""


def connector_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each connector id a deterministic sequential number and count segment references to it."""
    reference_counts = (
        read_table(spark, data_dir, "map_segments")
        .select(explode("connectors.connector_id").alias("connector_id"))
        .dropna()
        .groupBy("connector_id")
        .agg(count("*").alias("uses"))
    )
    return number_rows(reference_counts, ["connector_id"], "connector_no").frame.select(
        "connector_id", "connector_no", "uses"
    )


SEGMENT_SOURCES_SQL = """
    SELECT id, source.dataset, source.record_id FROM (SELECT id, unnest(sources) AS source FROM map_segments)"""


def segment_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode ``sources`` into one row per segment and source record."""
    return read_table(spark, data_dir, "map_segments").select("id", inline("sources"))


SEGMENT_LABELS_SQL = """
    SELECT id, coalesce(names.primary, subclass, class, subtype, 'unknown') AS label FROM map_segments"""


def segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each segment with its name, falling back to its most specific non-null classification."""
    label = coalesce("names.primary", "subclass", "class", "subtype", lit("unknown"))
    return read_table(spark, data_dir, "map_segments").select(
        "id", label.alias("label")
    )


SEGMENT_BOXES_SQL = (
    "SELECT id, bbox.xmin, bbox.xmax, bbox.ymin, bbox.ymax FROM map_segments"
)


def segment_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the stored bounding boxes into columns for tools that cannot read structs."""
    return read_table(spark, data_dir, "map_segments").select("id", "bbox.*")


RESTRICTED_STREETS_SQL = """
    SELECT id, names.primary AS primary_name FROM map_segments
    WHERE primary_name IS NOT NULL AND access_restrictions IS NOT NULL"""


def restricted_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return named segments with non-null ``access_restrictions``."""
    return (
        read_table(spark, data_dir, "map_segments")
        .filter(
            col("names.primary").isNotNull() & col("access_restrictions").isNotNull()
        )
        .select("id", col("names.primary").alias("primary_name"))
    )


PLACE_DIRECTORY_SQL = "SELECT id, names.primary AS primary_name, categories.primary AS category FROM map_places"


def place_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's name and category. Other nested fields are pruned from the scan."""
    return read_table(spark, data_dir, "map_places").select(
        "id",
        col("names.primary").alias("primary_name"),
        col("categories.primary").alias("category"),
    )


PLACE_CONTACTS_SQL = "SELECT id, websites[1] AS website, addresses[1].freeform AS address FROM map_places"


def place_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place's first website and first address, or null where the array is empty or null."""
    return read_table(spark, data_dir, "map_places").select(
        "id",
        try_element_at("websites", lit(1)).alias("website"),
        try_element_at("addresses", lit(1))["freeform"].alias("address"),
    )


PLACE_DETAIL_COUNTS_SQL = """
    SELECT id, nullif(len(websites), 0)::INT AS websites, nullif(len(addresses), 0)::INT AS addresses
    FROM map_places"""


def place_detail_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each place's websites and addresses, returning null where there are none."""
    places = read_table(spark, data_dir, "map_places")
    return places.select(
        "id", *(list_length(name).alias(name) for name in ("websites", "addresses"))
    )


def summarise_places(places: DataFrame) -> DataFrame:
    """Flatten nested place records from any source into one summary row each."""
    return places.selectExpr(
        "id",
        "names.`primary` AS primary_name",
        "categories.`primary` AS category",
        "array_size(categories.alternate) AS alternate_count",
        "get(addresses, 0).locality AS locality",
        "confidence",
    )
