"""Queries on customers and their orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    expr,
    lit,
    substring,
)

from lakeway.functions.money import exact_sum, total_revenue
from lakeway.functions.periods import Period, quarter
from lakeway.plans.tpch.geography import customers_in
from lakeway.sources.tables import TradeTables


def top_returning_customers(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    ordered: Period = quarter(1993, 4),
    top: int = 20,
) -> DataFrame:
    """Find the top customers by revenue lost to returned items, for orders placed in the given period."""
    tables = TradeTables(spark, data_dir)
    return (
        tables["lineitem"]
        .filter("l_returnflag = 'R'")
        .join(
            tables["orders"].filter(ordered.contains("o_orderdate")),
            expr("l_orderkey = o_orderkey"),
        )
        .groupBy("o_custkey")
        .agg(total_revenue().alias("revenue"))
        .join(customers_in(tables, tables["nation"]), expr("o_custkey = c_custkey"))
        .select(
            "c_custkey",
            "c_name",
            "revenue",
            "c_acctbal",
            "n_name",
            "c_address",
            "c_phone",
            "c_comment",
        )
        .orderBy(desc_nulls_first("revenue"), "c_custkey")
        .limit(top)
    )


def customers_by_order_count(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    ignored_comments: str = "%special%requests%",
) -> DataFrame:
    """Count customers by number of orders (including zero), excluding orders matching ``ignored_comments``."""
    tables = TradeTables(spark, data_dir)
    order_counts = (
        tables["orders"]
        .filter(~col("o_comment").like(ignored_comments))
        .groupBy("o_custkey")
        .count()
    )
    return (
        tables["customer"]
        .join(order_counts, expr("c_custkey = o_custkey"), "left")
        .groupBy(coalesce("count", lit(0)).alias("c_count"))
        .agg(count("*").alias("custdist"))
        .orderBy(desc("custdist"), desc("c_count"))
    )


def large_volume_orders(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    quantity_above: int = 300,
    top: int = 100,
) -> DataFrame:
    """Return the highest-priced orders whose total quantity exceeds ``quantity_above``, with their customers."""
    tables = TradeTables(spark, data_dir)
    return (
        tables["lineitem"]
        .groupBy("l_orderkey")
        .agg(exact_sum("l_quantity").alias("sum_qty"))
        .filter(col("sum_qty") > quantity_above)
        .join(tables["orders"], expr("l_orderkey = o_orderkey"))
        .join(tables["customer"], expr("o_custkey = c_custkey"))
        .select(
            "c_name",
            "c_custkey",
            "o_orderkey",
            "o_orderdate",
            "o_totalprice",
            "sum_qty",
        )
        .orderBy(
            desc_nulls_first("o_totalprice"),
            asc_nulls_last("o_orderdate"),
            "o_orderkey",
        )
        .limit(top)
    )


def idle_wealthy_customers(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    country_codes: Sequence[str] = ("13", "31", "23", "29", "30", "18", "17"),
) -> DataFrame:
    """Aggregate customers with an above-average balance and no orders by phone country code."""
    tables = TradeTables(spark, data_dir)
    positive_balance_customers = (
        tables["customer"]
        .withColumn("cntrycode", substring("c_phone", 1, 2))
        .filter(col("cntrycode").isin(*country_codes) & (col("c_acctbal") > 0))
    )
    totals = positive_balance_customers.agg(
        expr("struct(sum(c_acctbal) AS balance, count(*) AS customers)")
    )
    buyers = tables["orders"].select("o_custkey").distinct()
    return (
        positive_balance_customers.withColumn("overall", totals.scalar())
        .filter("c_acctbal * overall.customers > overall.balance")
        .join(buyers, expr("c_custkey = o_custkey"), "left_anti")
        .groupBy("cntrycode")
        .agg(count("*").alias("numcust"), exact_sum("c_acctbal").alias("totacctbal"))
        .orderBy("cntrycode")
    )
