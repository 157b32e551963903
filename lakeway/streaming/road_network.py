"""Incrementally update a stored road network as segment files arrive, without rebuilding it or reassigning IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    substring,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeway.functions.geometry import LINE_TYPE, POINT_TYPE
from lakeway.operators.numbering import number_along_curve, number_rows
from lakeway.operators.roads import network
from lakeway.operators.roads.segments import filter_drivable, split, split_by_validity
from lakeway.parallel import run_concurrently
from lakeway.sources.catalog import append, quote_identifier
from lakeway.streaming.runtime import StreamStore
from lakeway.workspace import checkpoint

PREFIX_CHARS = 3

_VERSION_COLUMNS = f"vertex_id bigint, connector_id string, geometry {POINT_TYPE}, segment_id string, `at` double"
_EDGE_COLUMNS = f"""
    id string, piece_no int, edge_id bigint, source_vertex_id bigint, target_vertex_id bigint,
    connector_source string, connector_target string, length double, cost double, reverse_cost double,
    class string, subclass string, surface string, speed_kmph float, primary_name string, one_way boolean,
    geometry {LINE_TYPE}"""


def maintain_network(
    segments_df: DataFrame, store: StreamStore, prefix_chars: int = PREFIX_CHARS
) -> StreamingQuery:
    """Keep the store's ``vertices``, ``edges`` and ``quarantine`` in sync with all segments ingested so far.

    Use ``roads.build.stored_network`` to open the namespace for routing. Each segment ID must arrive only once.

    Vertices are upserted using merge-on-read: a batch appends only new or moved vertices to ``vertex_versions``,
    and the ``vertices`` view selects the latest version, so earlier files are never rewritten.
    Versions are partitioned by the first ``prefix_chars`` of the connector ID, which nearby features share, and a batch
    scans only the affected partitions. The next available IDs come from the previous batch's row in ``counters``.

    Replays are idempotent because a batch reads only the output of earlier batches. A replay overwrites its own
    partitions of the other tables, and the versions it appends are identical to any from the earlier attempt.
    """
    spark = segments_df.sparkSession
    prefix_col = f"connector_prefix_{prefix_chars}"

    def open_table(name: str, schema_ddl: str, partition: str = "batch_id") -> str:
        return store.open_table(
            spark, name, StructType.fromDDL(f"{schema_ddl}, batch_id bigint"), partition
        )

    quarantine_table, versions_table, edges_table, counters_table = run_concurrently(
        spark,
        [
            lambda: open_table(
                "quarantine", f"{segments_df.schema.toDDL()}, reason string"
            ),
            lambda: open_table(
                "vertex_versions",
                f"{_VERSION_COLUMNS}, {prefix_col} string",
                prefix_col,
            ),
            lambda: open_table("edges", _EDGE_COLUMNS),
            lambda: open_table("counters", "next_vertex bigint, next_edge bigint"),
        ],
    )
    # Distribute by vertex_id only, so that joining the view to edge endpoints needs no second shuffle or sort.
    spark.sql(f"""
        CREATE OR REPLACE VIEW {quote_identifier(store.table("vertices"))} AS
        SELECT vertex_id, connector_id, max_by(geometry, batch_id) AS geometry
        FROM (SELECT * FROM {quote_identifier(versions_table)} DISTRIBUTE BY vertex_id)
        GROUP BY vertex_id, connector_id""")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        next_vertex_id, next_edge_id, *_ = session.table(counters_table).filter(
            col("batch_id") == batch_id - 1
        ).first() or (1, 1)
        valid_df, invalid_df = split_by_validity(_repartition_small_batch(batch_df))
        roads_df = filter_drivable(valid_df)
        # Hex-encode the prefix because partition directory names cannot be empty or differ only by case.
        prefix_expr = concat(
            lit("x"), F.hex(substring("connector_id", 1, prefix_chars))
        )
        connectors, pieces_df, _ = run_concurrently(
            session,
            [
                lambda: checkpoint(
                    network.resolve_connector_locations(roads_df),
                    prefixes=collect_set(prefix_expr),
                ),
                lambda: checkpoint(
                    split(roads_df).withColumn("_piece", monotonically_increasing_id())
                ).frame,
                lambda: _write_batch(invalid_df, quarantine_table, batch_id),
            ],
        )
        versions_filter = col(prefix_col).isin(*connectors.metrics["prefixes"]) & (
            col("batch_id") < batch_id
        )
        vertices_df, new_vertex_count = _resolve_vertex_upserts(
            connectors.frame,
            session.table(versions_table).filter(versions_filter),
            next_vertex_id,
        )
        changes_df = (
            vertices_df.filter("changed")
            .drop("changed")
            .withColumn("batch_id", lit(batch_id))
        )
        changes_df = changes_df.withColumn(prefix_col, prefix_expr)
        append(changes_df.hint("rebalance", prefix_col), versions_table)

        new_edges_df, new_edge_count = _build_edges(
            pieces_df, vertices_df, next_edge_id
        )
        _write_batch(new_edges_df, edges_table, batch_id)
        counter_exprs = (
            f"{next_vertex_id + new_vertex_count}L AS next_vertex",
            f"{next_edge_id + new_edge_count}L AS next_edge",
        )
        _write_batch(
            session.range(0, 1, numPartitions=1).selectExpr(*counter_exprs),
            counters_table,
            batch_id,
        )

    return store.start(segments_df, process_batch)


def _repartition_small_batch(batch_df: DataFrame) -> DataFrame:
    """Repartition a small batch, often a single file, so its segments are not all split and measured on one core.

    A batch with at least one partition per core is not shuffled, so its task count still scales with its size.
    """
    parallelism = batch_df.sparkSession.sparkContext.defaultParallelism
    return (
        batch_df.repartition(parallelism, "id")
        if batch_df.rdd.getNumPartitions() < parallelism
        else batch_df
    )


def _resolve_vertex_upserts(
    connectors_df: DataFrame, versions_df: DataFrame, next_vertex_id: int
) -> tuple[DataFrame, int]:
    """Return a batch's connectors with their ``vertex_id`` and a ``changed`` flag, plus the number of new vertices."""
    existing_df = versions_df.groupBy("connector_id").agg(
        F.min("vertex_id").alias("vertex_id"),
        expr("min(struct(segment_id, `at`)) AS placed_by"),
    )
    joined_df = checkpoint(
        connectors_df.join(existing_df, "connector_id", "left")
        .withColumn(
            "changed", expr("placed_by IS NULL OR struct(segment_id, `at`) < placed_by")
        )
        .drop("placed_by")
    ).frame
    unmatched_df = joined_df.filter("vertex_id IS NULL").drop("vertex_id")
    new_vertices = number_along_curve(
        unmatched_df, ["connector_id"], "vertex_id", next_vertex_id
    )
    return (
        joined_df.filter("vertex_id IS NOT NULL").unionByName(new_vertices.frame),
        new_vertices.rows,
    )


def _build_edges(
    pieces_df: DataFrame, vertices_df: DataFrame, next_edge_id: int
) -> tuple[DataFrame, int]:
    """Return edges with assigned IDs, and their count. ``pieces_df`` must be materialized with a unique ``_piece`` key.

    Only key columns pass through the vertex joins and the sort. Geometry and attributes are shuffled once, to join
    with the assigned IDs, and costs are computed afterwards.
    """
    endpoints_df = pieces_df.select(
        "_piece", "id", "piece_no", "connector_source", "connector_target"
    )
    edge_keys_df = network.attach_vertices(endpoints_df, vertices_df).drop(
        "connector_source", "connector_target"
    )
    numbered = number_rows(
        edge_keys_df, ["source_vertex_id", "id", "piece_no"], "edge_id", next_edge_id
    )
    return (
        network.compute_piece_costs(
            pieces_df.join(numbered.frame.drop("id", "piece_no"), "_piece")
        ),
        numbered.rows,
    )


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    spark = df.sparkSession
    columns = spark.table(table).drop("batch_id").columns
    spark.sql(
        f"INSERT OVERWRITE {quote_identifier(table)} PARTITION (batch_id = {batch_id}) SELECT * FROM {{rows}}",
        rows=df.select(*columns),
    )
