"""Run the TPC-H query suite against a namespace, or compare its results across two namespaces."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeway.operators.compare import compare_results
from lakeway.parallel import run_concurrently
from lakeway.plans.tpch import customers, markets, pricing, shipping, suppliers
from lakeway.sources.catalog import bind_to_session, create_isolated_session
from lakeway.sources.datasets import load_trade_tables, publish_parquet
from lakeway.sources.tables import trade_patterns
from lakeway.workspace import checkpoint, scratch_root, unique_name

# Queries keyed by their number in the TPC-H specification.
SUITE = {
    "tpch_q01": pricing.pricing_summary,
    "tpch_q02": suppliers.cheapest_suppliers,
    "tpch_q03": shipping.top_unshipped_orders,
    "tpch_q04": shipping.late_orders_by_priority,
    "tpch_q05": markets.local_supplier_revenue,
    "tpch_q06": pricing.forgone_discount_revenue,
    "tpch_q07": markets.trade_between_nations,
    "tpch_q08": markets.national_market_share,
    "tpch_q09": markets.product_family_profit,
    "tpch_q10": customers.top_returning_customers,
    "tpch_q11": suppliers.important_stock,
    "tpch_q12": shipping.late_lines_by_ship_mode,
    "tpch_q13": customers.customers_by_order_count,
    "tpch_q14": pricing.promotion_effect,
    "tpch_q15": suppliers.top_suppliers,
    "tpch_q16": suppliers.suppliers_per_part_group,
    "tpch_q17": pricing.small_quantity_revenue,
    "tpch_q18": customers.large_volume_orders,
    "tpch_q19": pricing.bundle_revenue,
    "tpch_q20": suppliers.overstocked_suppliers,
    "tpch_q21": shipping.sole_late_suppliers,
    "tpch_q22": customers.idle_wealthy_customers,
}


def run_suite(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    """Run every query against ``namespace`` and return the checkpointed results by query name."""
    session = create_isolated_session(spark, namespace)

    def run_query(query) -> DataFrame:
        return checkpoint(query(session)).frame

    return dict(
        zip(
            SUITE,
            run_concurrently(
                session, [partial(run_query, query) for query in SUITE.values()]
            ),
        )
    )


def compare_namespaces(spark: SparkSession, left: str, right: str) -> DataFrame:
    """Run the suite on two namespaces and return ``left_rows``, ``right_rows`` and ``same_rows`` per query ``name``."""
    return bind_to_session(
        spark, compare_results(run_suite(spark, left), run_suite(spark, right))
    )


def compare_lake_with_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the suite on the source files and on a loaded copy to verify that loading preserves query results."""
    patterns = trade_patterns(data_dir)
    parent_folder = scratch_root(spark)
    lake_ns = unique_name("lake")
    loaded_ns = unique_name("loaded")
    publish_parquet(spark, lake_ns, patterns, parent_folder)
    load_trade_tables(spark, loaded_ns, patterns, parent_folder)
    return compare_namespaces(spark, lake_ns, loaded_ns).toDF(
        "query_name", "lake_rows", "loaded_rows", "same_rows"
    )
