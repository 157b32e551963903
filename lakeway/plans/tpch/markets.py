"""Queries on revenue and profit by nation and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_first, expr, lit, when, year

from lakeway.functions.money import exact_sum, ratio, revenue, total_revenue
from lakeway.functions.periods import Period, years
from lakeway.plans.tpch.geography import (
    customers_in,
    nations_by_name,
    nations_of_region,
    suppliers_in,
)
from lakeway.sources.tables import TradeTables


def local_supplier_revenue(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    region: str = "ASIA",
    ordered: Period = years(1994),
) -> DataFrame:
    """Compute revenue by nation in a region, from line items whose customer and supplier are both in that nation."""
    tables = TradeTables(spark, data_dir)
    nations = nations_of_region(tables, region)
    orders = (
        tables["orders"]
        .filter(ordered.contains("o_orderdate"))
        .join(customers_in(tables, nations), expr("o_custkey = c_custkey"))
    )
    suppliers = suppliers_in(tables, nations).select("s_suppkey", "s_nationkey")
    return (
        tables["lineitem"]
        .join(orders, expr("l_orderkey = o_orderkey"))
        .join(suppliers, expr("l_suppkey = s_suppkey AND c_nationkey = s_nationkey"))
        .groupBy("n_name")
        .agg(total_revenue().alias("revenue"))
        .orderBy(desc_nulls_first("revenue"), "n_name")
    )


def trade_between_nations(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    nations: tuple[str, str] = ("FRANCE", "GERMANY"),
    shipped: Period = years(1995, 1996),
) -> DataFrame:
    """Compute yearly revenue from goods shipped between two nations, in each direction."""
    tables = TradeTables(spark, data_dir)
    nation_pair = nations_by_name(tables, *nations)
    suppliers = suppliers_in(tables, nation_pair).selectExpr(
        "s_suppkey", "n_name AS supp_nation"
    )
    customers = customers_in(tables, nation_pair).selectExpr(
        "c_custkey", "n_name AS cust_nation"
    )
    orders = tables["orders"].join(customers, expr("o_custkey = c_custkey"))
    return (
        tables["lineitem"]
        .filter(shipped.contains("l_shipdate"))
        .join(suppliers, expr("l_suppkey = s_suppkey"))
        .join(orders, expr("l_orderkey = o_orderkey AND supp_nation <> cust_nation"))
        .groupBy("supp_nation", "cust_nation", year("l_shipdate").alias("l_year"))
        .agg(total_revenue().alias("revenue"))
        .orderBy("supp_nation", "cust_nation", "l_year")
    )


def national_market_share(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    nation: str = "BRAZIL",
    region: str = "AMERICA",
    part_type: str = "ECONOMY ANODIZED STEEL",
    ordered: Period = years(1995, 1996),
) -> DataFrame:
    """Compute a supplier nation's yearly market share for a part type within a region."""
    tables = TradeTables(spark, data_dir)
    parts = tables["part"].filter(col("p_type") == part_type)
    customers = customers_in(tables, nations_of_region(tables, region))
    orders = (
        tables["orders"]
        .filter(ordered.contains("o_orderdate"))
        .join(customers, expr("o_custkey = c_custkey"), "left_semi")
    )
    nation_revenue = when(col("n_name") == nation, revenue())
    return (
        tables["lineitem"]
        .join(parts, expr("l_partkey = p_partkey"), "left_semi")
        .join(orders, expr("l_orderkey = o_orderkey"))
        .join(suppliers_in(tables, tables["nation"]), expr("l_suppkey = s_suppkey"))
        .groupBy(year("o_orderdate").alias("o_year"))
        .agg(
            ratio(coalesce(F.sum(nation_revenue), lit(0)), total_revenue()).alias(
                "mkt_share"
            )
        )
        .orderBy("o_year")
    )


def product_family_profit(
    spark: SparkSession, data_dir: str | None = None, *, name_contains: str = "green"
) -> DataFrame:
    """Compute profit by supplier nation and order year for parts whose name contains ``name_contains``."""
    tables = TradeTables(spark, data_dir)
    parts = tables["part"].filter(col("p_name").contains(name_contains))
    part_suppliers = (
        tables["partsupp"]
        .join(parts, expr("ps_partkey = p_partkey"), "left_semi")
        .join(suppliers_in(tables, tables["nation"]), expr("ps_suppkey = s_suppkey"))
    )
    return (
        tables["lineitem"]
        .join(parts, expr("l_partkey = p_partkey"), "left_semi")
        .join(part_suppliers, expr("l_partkey = ps_partkey AND l_suppkey = ps_suppkey"))
        .join(tables["orders"], expr("l_orderkey = o_orderkey"))
        .groupBy(col("n_name").alias("nation"), year("o_orderdate").alias("o_year"))
        .agg(
            exact_sum(revenue() - expr("ps_supplycost * l_quantity"), 4).alias(
                "sum_profit"
            )
        )
        .orderBy("nation", desc_nulls_first("o_year"))
    )
