"""TPC-H queries on unshipped and late orders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    desc_nulls_first,
    expr,
)

from lakeway.functions.money import total_revenue
from lakeway.functions.periods import Period, quarter, years
from lakeway.plans.tpch.geography import nations_by_name, suppliers_in
from lakeway.sources.tables import TradeTables

# The order priorities that count as high.
HIGH_PRIORITIES = ("1-URGENT", "2-HIGH")


def top_unshipped_orders(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    segment: str = "BUILDING",
    day: date = date(1995, 3, 15),
    top: int = 10,
) -> DataFrame:
    """Return a market segment's orders with the highest unshipped revenue as of ``day``."""
    tables = TradeTables(spark, data_dir)
    customers = tables["customer"].filter(col("c_mktsegment") == segment)
    orders = (
        tables["orders"]
        .filter(col("o_orderdate") < day)
        .join(customers, expr("o_custkey = c_custkey"), "left_semi")
    )
    return (
        tables["lineitem"]
        .filter(col("l_shipdate") > day)
        .groupBy("l_orderkey")
        .agg(total_revenue().alias("revenue"))
        .join(orders, expr("l_orderkey = o_orderkey"))
        .select("l_orderkey", "revenue", "o_orderdate", "o_shippriority")
        .orderBy(desc_nulls_first("revenue"), "o_orderdate", "l_orderkey")
        .limit(top)
    )


def late_orders_by_priority(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    ordered: Period = quarter(1993, 3),
) -> DataFrame:
    """Count a period's orders with at least one line item received late, by order priority."""
    tables = TradeTables(spark, data_dir)
    late_order_keys = (
        tables["lineitem"]
        .filter("l_commitdate < l_receiptdate")
        .select("l_orderkey")
        .distinct()
    )
    return (
        tables["orders"]
        .filter(ordered.contains("o_orderdate"))
        .join(late_order_keys, expr("o_orderkey = l_orderkey"))
        .groupBy("o_orderpriority")
        .agg(count("*").alias("order_count"))
        .orderBy(asc_nulls_last("o_orderpriority"))
    )


def late_lines_by_ship_mode(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    ship_modes: Sequence[str] = ("MAIL", "SHIP"),
    received: Period = years(1994),
) -> DataFrame:
    """Count line items shipped on time but received late, by ship mode and high or low order priority."""
    tables = TradeTables(spark, data_dir)
    is_high_priority = col("o_orderpriority").isin(*HIGH_PRIORITIES)
    return (
        tables["lineitem"]
        .filter(
            col("l_shipmode").isin(*ship_modes) & received.contains("l_receiptdate")
        )
        .filter("l_shipdate < l_commitdate AND l_commitdate < l_receiptdate")
        .join(tables["orders"], expr("l_orderkey = o_orderkey"))
        .groupBy("l_shipmode")
        .agg(
            count_if(is_high_priority).alias("high_line_count"),
            count_if(~is_high_priority).alias("low_line_count"),
        )
        .orderBy("l_shipmode")
    )


def sole_late_suppliers(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    nation: str = "SAUDI ARABIA",
    top: int = 100,
) -> DataFrame:
    """Return the suppliers that were most often the only late supplier on a completed multi-supplier order.

    Comparing the min and max supplier key per order, over all line items and over the late ones, checks both
    "multiple suppliers" and "only one late supplier" in a single scan, avoiding a self-join on ``lineitem``.
    """
    tables = TradeTables(spark, data_dir)
    completed_orders = tables["orders"].filter("o_orderstatus = 'F'")
    return (
        tables["lineitem"]
        .withColumn(
            "late_supplier", expr("if(l_receiptdate > l_commitdate, l_suppkey, NULL)")
        )
        .groupBy("l_orderkey")
        .agg(
            expr(
                "min(l_suppkey) < max(l_suppkey) AND min(late_supplier) = max(late_supplier) AS alone"
            ),
            F.min("late_supplier").alias("s_suppkey"),
            count("late_supplier").alias("late_lines"),
        )
        .filter("alone")
        .join(completed_orders, expr("l_orderkey = o_orderkey"), "left_semi")
        .join(suppliers_in(tables, nations_by_name(tables, nation)), "s_suppkey")
        .groupBy("s_name")
        .agg(F.sum("late_lines").alias("numwait"))
        .orderBy(desc("numwait"), asc_nulls_last("s_name"))
        .limit(top)
    )
