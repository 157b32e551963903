"""Reports on customers and suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, substring

from lakeway.functions.money import total_revenue
from lakeway.operators.relational import not_in_per_group
from lakeway.plans.tpch.geography import customers_in, suppliers_in
from lakeway.sources.tables import TradeTables

NEVER_ORDERED_AT_PRIORITY_SQL = """
    SELECT priority AS o_orderpriority, c_custkey
    FROM (SELECT DISTINCT o_orderpriority AS priority FROM lake_orders WHERE priority IS NOT NULL),
    LATERAL (
        SELECT c_custkey FROM lake_customer
        WHERE c_custkey NOT IN (SELECT o_custkey FROM lake_orders WHERE o_orderpriority = priority)
    )"""


def never_ordered_at_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each priority, return the customers with no orders at that priority.

    Follows ``NOT IN`` semantics: a priority yields no rows if any of its orders has a null customer key.
    """
    tables = TradeTables(spark, data_dir)
    return not_in_per_group(
        tables["customer"],
        "c_custkey",
        tables["orders"],
        "o_orderpriority",
        "o_custkey",
    )


CUSTOMERS_WITHOUT_ORDERS_SQL = """
    SELECT c_custkey, c_name FROM lake_customer WHERE NOT EXISTS (FROM lake_orders WHERE o_custkey = c_custkey)"""


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with no orders."""
    tables = TradeTables(spark, data_dir)
    buyers = tables["orders"].select("o_custkey").distinct()
    return (
        tables["customer"]
        .join(buyers, expr("c_custkey = o_custkey"), "left_anti")
        .select("c_custkey", "c_name")
    )


FREQUENT_CUSTOMERS_SQL = """
    SELECT c_custkey, c_name FROM lake_customer
    WHERE c_custkey IN (SELECT o_custkey FROM lake_orders GROUP BY o_custkey HAVING count(*) >= 10)"""


def frequent_customers(
    spark: SparkSession, data_dir: str, min_orders: int = 10
) -> DataFrame:
    """Return customers with at least ``min_orders`` orders."""
    tables = TradeTables(spark, data_dir)
    frequent = (
        tables["orders"].groupBy("o_custkey").count().filter(col("count") >= min_orders)
    )
    return (
        tables["customer"]
        .join(frequent, expr("c_custkey = o_custkey"), "left_semi")
        .select("c_custkey", "c_name")
    )


CUSTOMERS_WITH_OPEN_ORDERS_SQL = """
    SELECT c_custkey, o_orderkey, o_totalprice
    FROM lake_customer LEFT JOIN lake_orders ON o_custkey = c_custkey AND o_orderstatus = 'O'"""


def customers_with_open_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customers to their open orders, with null order columns for customers who have none.

    Spark cannot split a skewed key on the null-supplying side of an outer join. Matched rows therefore come from an
    inner join, which supports skew handling, and unmatched rows from an anti join on the distinct keys.
    """
    tables = TradeTables(spark, data_dir)
    customers = tables["customer"].select("c_custkey")
    join_condition = expr("c_custkey = o_custkey")
    open_orders = tables["orders"].filter("o_orderstatus = 'O'")
    matched = customers.join(open_orders, join_condition).select(
        "c_custkey", "o_orderkey", "o_totalprice"
    )
    unmatched = customers.join(
        open_orders.select("o_custkey").distinct(), join_condition, "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


CONTACT_COVERAGE_SQL = """
    SELECT c_mktsegment, count(*) AS customers, count(c_phone) AS with_phone, count(c_nationkey) AS with_nation
    FROM lake_customer
    GROUP BY ALL"""


def contact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers, non-null phone numbers and non-null nation keys by market segment."""
    return (
        TradeTables(spark, data_dir)["customer"]
        .groupBy("c_mktsegment")
        .agg(
            count("*").alias("customers"),
            count("c_phone").alias("with_phone"),
            count("c_nationkey").alias("with_nation"),
        )
    )


DIALLING_CODES_SQL = """
    SELECT s_nationkey, left(s_phone, 2) AS country_code, count(*) AS suppliers FROM lake_supplier GROUP BY ALL"""


def dialling_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suppliers by nation and phone country code. A rare code indicates a data entry error."""
    return (
        TradeTables(spark, data_dir)["supplier"]
        .groupBy("s_nationkey", substring("s_phone", 1, 2).alias("country_code"))
        .agg(count("*").alias("suppliers"))
    )


HIGH_BALANCE_SUPPLIERS_SQL = """
    SELECT s_suppkey, s_name, s_acctbal FROM lake_supplier
    QUALIFY s_acctbal * count(s_acctbal) OVER () > sum(s_acctbal) OVER ()"""


def high_balance_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suppliers whose account balance exceeds the exact mean across all suppliers."""
    suppliers = TradeTables(spark, data_dir)["supplier"]
    totals = suppliers.agg(
        expr("struct(sum(s_acctbal) AS balance, count(s_acctbal) AS suppliers)")
    )
    return (
        suppliers.withColumn("overall", totals.scalar())
        .filter("s_acctbal * overall.suppliers > overall.balance")
        .select("s_suppkey", "s_name", "s_acctbal")
    )


CHEAPEST_OFFERS_SQL = """
    SELECT ps_partkey, ps_suppkey, ps_supplycost, max(ps_supplycost) OVER same_part AS worst_cost
    FROM lake_partsupp
    WINDOW same_part AS (PARTITION BY ps_partkey)
    QUALIFY ps_supplycost = min(ps_supplycost) OVER same_part"""


def cheapest_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each part's lowest-cost suppliers, including ties, along with its maximum supply cost."""
    part_suppliers = TradeTables(spark, data_dir)["partsupp"]
    cost_bounds = part_suppliers.groupBy("ps_partkey").agg(
        F.min("ps_supplycost").alias("ps_supplycost"),
        F.max("ps_supplycost").alias("worst_cost"),
    )
    min_cost_suppliers = part_suppliers.join(
        cost_bounds, ["ps_partkey", "ps_supplycost"]
    )
    return min_cost_suppliers.select(
        "ps_partkey", "ps_suppkey", "ps_supplycost", "worst_cost"
    )


_TRADE_JOIN_SQL = """
    FROM lake_lineitem
    JOIN lake_orders ON o_orderkey = l_orderkey
    JOIN lake_customer ON c_custkey = o_custkey
    JOIN lake_supplier ON s_suppkey = l_suppkey
    JOIN lake_nation seller ON seller.n_nationkey = s_nationkey
    JOIN lake_nation buyer ON buyer.n_nationkey = c_nationkey"""

NATION_FLOWS_SQL = f"""
    SELECT seller.n_name AS from_nation, buyer.n_name AS to_nation, count(*) AS line_count
    {_TRADE_JOIN_SQL}
    GROUP BY ALL"""


def nation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count line items by supplier nation and customer nation."""
    tables = TradeTables(spark, data_dir)
    nations = tables["nation"]
    return (
        _join_trade_tables(tables, nations.alias("seller"), nations.alias("buyer"))
        .groupBy(
            col("seller.n_name").alias("from_nation"),
            col("buyer.n_name").alias("to_nation"),
        )
        .agg(count("*").alias("line_count"))
    )


MANUFACTURER_REVENUE_BY_REGION_SQL = f"""
    SELECT r_name, p_mfgr, seller.n_regionkey = r_regionkey AS sourced_locally,
           sum(l_extendedprice::DECIMAL(30,2) * (1 - l_discount)) AS revenue
    {_TRADE_JOIN_SQL}
    JOIN lake_region ON r_regionkey = buyer.n_regionkey
    JOIN lake_part ON p_partkey = l_partkey
    GROUP BY ALL"""


def manufacturer_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by manufacturer, customer region and whether the supplier is in the same region."""
    tables = TradeTables(spark, data_dir)
    nations_with_region = tables["nation"].join(
        tables["region"], expr("n_regionkey = r_regionkey")
    )
    return (
        _join_trade_tables(
            tables, tables["nation"].alias("seller"), nations_with_region
        )
        .join(tables["part"], expr("l_partkey = p_partkey"))
        .groupBy(
            "r_name",
            "p_mfgr",
            expr("seller.n_regionkey = r_regionkey AS sourced_locally"),
        )
        .agg(total_revenue().alias("revenue"))
    )


def _join_trade_tables(
    tables: TradeTables, supplier_nations: DataFrame, customer_nations: DataFrame
) -> DataFrame:
    orders = tables["orders"].join(
        customers_in(tables, customer_nations), expr("o_custkey = c_custkey")
    )
    return (
        tables["lineitem"]
        .join(orders, expr("l_orderkey = o_orderkey"))
        .join(suppliers_in(tables, supplier_nations), expr("l_suppkey = s_suppkey"))
    )
