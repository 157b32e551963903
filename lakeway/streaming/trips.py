"""Streaming jobs that process incoming route requests against a static road network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from lakeway.functions.geometry import make_point
from lakeway.operators.roads.router import Router, build_vertex_index
from lakeway.sources.catalog import append
from lakeway.streaming.keyed import KeyedTable
from lakeway.streaming.runtime import StreamStore
from lakeway.workspace import checkpoint

TRIP_IDS_PER_PARTITION = 100_000

ROUTE_RESULT_COLUMNS = (
    "trip_id bigint, requested_at timestamp_ntz, seconds double, geojson string"
)
START_COLUMNS = (
    "trip_id bigint, hour_start timestamp_ntz, connector_id string, day date"
)
DEMAND_COLUMNS = "hour_start timestamp_ntz, connector_id string, trips bigint, day date"


def route_requests(
    requests_df: DataFrame,
    router: Router,
    store: StreamStore,
    keys_per_partition: int = TRIP_IDS_PER_PARTITION,
) -> StreamingQuery:
    """Route each new trip and append the result to the store's ``answers``. Duplicate requests are skipped.

    Results are range-partitioned by trip ID, and a batch scans only the affected partitions.
    """
    results_table = KeyedTable(
        requests_df.sparkSession,
        store,
        "answers",
        ROUTE_RESULT_COLUMNS,
        ["trip_id"],
        keys_per_partition,
    )

    def route_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_requests = checkpoint(results_table.unseen(batch_df))
        if new_requests.rows:
            routes_df = router.routes(new_requests.frame, carry=["requested_at"])
            results_table.append(routes_df.drop("source_connector", "target_connector"))

    return store.start(requests_df, route_batch)


def maintain_hourly_demand(
    requests_df: DataFrame, vertices_df: DataFrame, store: StreamStore
) -> StreamingQuery:
    """Maintain distinct trip counts per hour and origin vertex in the store's ``demand`` table.

    Each trip is snapped to its nearest vertex once and recorded in ``starts``, from which the affected day partitions
    are re-aggregated. A retried request keeps its original timestamp, so no other partition is read or written.
    """
    spark = requests_df.sparkSession
    starts_table = store.open_table(spark, "starts", START_COLUMNS, partition="day")
    demand_table = store.open_table(spark, "demand", DEMAND_COLUMNS, partition="day")
    vertex_index = build_vertex_index(vertices_df)
    # Avoid date_trunc: it converts through the session time zone, where some hours do not exist (DST gaps).
    hour_start_sql = "timestampadd(HOUR, hour(requested_at), CAST(date(requested_at) AS timestamp_ntz))"

    def update_demand(batch_df: DataFrame, _batch_id: int) -> None:
        session = batch_df.sparkSession
        trips = checkpoint(
            batch_df.selectExpr(
                "trip_id",
                f"{hour_start_sql} AS hour_start",
                "date(requested_at) AS day",
                f"{make_point('origin_lon', 'origin_lat')} AS geometry",
            )
            .dropna()
            .distinct(),
            days=collect_set("day"),
        )
        if not trips.rows:
            return
        partition_filter = col("day").isin(*trips.metrics["days"])
        new_trips_df = trips.frame.join(
            session.table(starts_table).filter(partition_filter), "trip_id", "left_anti"
        )
        snapped_df = vertex_index.nearest(
            new_trips_df, ["trip_id", "hour_start", "day"]
        ).drop("vertex_id", "point", "distance")
        append(snapped_df.dropna().hint("rebalance", "day"), starts_table)

        counts_df = (
            session.table(starts_table)
            .filter(partition_filter)
            .groupBy("hour_start", "connector_id", "day")
            .count()
        )
        session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        counts_df.select("hour_start", "connector_id", "count", "day").write.insertInto(
            demand_table, overwrite=True
        )

    return store.start(requests_df, update_demand)
