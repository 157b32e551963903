"""Streaming jobs that process incoming order line files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeway.operators.pricing import summarise_pricing, aggregate_by_rate
from lakeway.sources.catalog import bind_to_session, create_isolated_session
from lakeway.streaming.keyed import KeyedTable
from lakeway.streaming.runtime import StreamStore
from lakeway.workspace import checkpoint

LINE_KEY = ("l_orderkey", "l_linenumber")
ORDER_KEYS_PER_PARTITION = 1_000_000
STATE_PARTITIONS = 8


def load_lines(
    lines_df: DataFrame,
    store: StreamStore,
    keys_per_partition: int = ORDER_KEYS_PER_PARTITION,
) -> StreamingQuery:
    """Append order lines to the store's ``lineitem``, deduplicating by key.

    The table is range-partitioned by order key and a batch scans only the affected partitions, so a late-arriving
    line costs one partition scan. No state is kept outside the table.
    """
    schema_ddl = lines_df.schema.toNullable().toDDL()
    table = KeyedTable(
        lines_df.sparkSession,
        store,
        "lineitem",
        schema_ddl,
        LINE_KEY,
        keys_per_partition,
    )
    return store.start(
        lines_df, lambda batch_df, _batch_id: table.append(table.unseen(batch_df))
    )


def maintain_pricing_summary(lines_df: DataFrame, store: StreamStore) -> StreamingQuery:
    """Keep the store's ``pricing_summary`` table up to date. Spark's state store holds the exact running totals."""
    totals_df = aggregate_by_rate(lines_df)
    table = store.open_table(
        lines_df.sparkSession, "pricing_summary", summarise_pricing(totals_df).schema
    )

    def write_summary(current_totals_df: DataFrame, _batch_id: int) -> None:
        # Materialize first so that the old summary stays readable until the new one is ready to write.
        checkpoint(summarise_pricing(current_totals_df)).frame.write.insertInto(
            table, overwrite=True
        )
        lines_df.sparkSession.catalog.refreshTable(table)

    # The state is a few hundred rows regardless of input size, and each state partition writes a file per batch.
    session = create_isolated_session(lines_df.sparkSession)
    session.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
    return store.start(bind_to_session(session, totals_df), write_summary, "complete")
