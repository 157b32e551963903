"""An append-only table deduplicated by key, with a per-batch cost that does not grow with table size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from lakeway.sources.catalog import append, quote_identifier
from lakeway.sources.layout import Layout
from lakeway.streaming.runtime import StreamStore
from lakeway.workspace import checkpoint


class KeyedTable:
    """A table range-partitioned on the first ``key`` column and exposed as the store's view ``name``.

    Each partition covers ``range_size`` values. A row's partition depends only on its key, so duplicates are detected
    however late they arrive. A batch scans only the key columns of the partitions that its keys fall in.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: StreamStore,
        name: str,
        schema_ddl: str,
        key: Sequence[str],
        range_size: int,
    ):
        self._key, self._span = list(key), range_size
        # The column name includes the range size, so resuming with a different size fails rather than missing old rows.
        self._partition = f"{key[0]}_div_{range_size}"
        table_schema_ddl = f"{schema_ddl}, {self._partition} bigint"
        self._table = store.open_table(
            spark, f"{name}_partitions", table_schema_ddl, self._partition
        )
        spark.sql(f"""
            CREATE OR REPLACE VIEW {quote_identifier(store.table(name))} AS
            SELECT * EXCEPT ({self._partition}) FROM {quote_identifier(self._table)}""")

    def unseen(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate ``batch_df`` by key and return the rows whose keys are not yet in the table."""
        deduplicated = checkpoint(
            batch_df.dropDuplicates(self._key),
            touched=collect_set(self._partition_of_row()),
        )
        existing_df = batch_df.sparkSession.table(self._table).filter(
            col(self._partition).isin(*deduplicated.metrics["touched"])
        )
        return deduplicated.frame.join(existing_df, self._key, "left_anti")

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return its row count. Callers should deduplicate with ``unseen`` first."""
        layout = Layout(lambda output_df: output_df.hint("rebalance", self._partition))
        return append(
            df.withColumn(self._partition, self._partition_of_row()),
            self._table,
            layout,
        )

    def _partition_of_row(self) -> Column:
        return expr(f"`{self._key[0]}` DIV {self._span}")
