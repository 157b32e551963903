"""Reports on order line items."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    trim,
    upper,
    when,
)

from lakeway.functions.money import exact_sum, mean, ratio, revenue, total_revenue
from lakeway.sources.tables import TradeTables

LINE_KEY = ("l_orderkey", "l_linenumber")

# Spelling variants of the air freight ship mode in the source data.
AIR_MODES = ("AIR", "AIR REG", "REG AIR", "air")

TRANSIT_TIMES_SQL = """
    SELECT l_orderkey AS order_key, l_linenumber AS line_no, upper(trim(l_shipmode)) AS ship_mode,
           (l_receiptdate - l_shipdate)::INT AS transit_days
    FROM lake_lineitem"""


def transit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line item's normalized ship mode and days from shipment to receipt."""
    return TradeTables(spark, data_dir)["lineitem"].select(
        col("l_orderkey").alias("order_key"),
        col("l_linenumber").alias("line_no"),
        upper(trim("l_shipmode")).alias("ship_mode"),
        datediff("l_receiptdate", "l_shipdate").alias("transit_days"),
    )


LINE_CHARGES_SQL = """
    SELECT l_orderkey, l_linenumber, l_extendedprice::DECIMAL(30,2) * (1 - l_discount) AS net_price,
           net_price * (1 + l_tax) AS charge, net_price::DOUBLE / nullif(l_quantity, 0)::DOUBLE AS unit_price
    FROM lake_lineitem"""


def line_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line item's exact price after discount and after tax, and its net unit price."""
    return TradeTables(spark, data_dir)["lineitem"].select(
        *LINE_KEY,
        revenue().cast("decimal(38,4)").alias("net_price"),
        (revenue() * expr("1 + l_tax")).alias("charge"),
        ratio(revenue(), col("l_quantity")).alias("unit_price"),
    )


RECEIVED_BEFORE_SHIPPED_SQL = """
    SELECT l_orderkey, l_linenumber, l_shipdate, l_receiptdate FROM lake_lineitem
    WHERE l_receiptdate < l_shipdate"""


def received_before_shipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid line items whose receipt date precedes their ship date."""
    line_items = TradeTables(spark, data_dir)["lineitem"]
    return line_items.filter(col("l_receiptdate") < col("l_shipdate")).select(
        *LINE_KEY, "l_shipdate", "l_receiptdate"
    )


LATE_RETURNED_OR_OPEN_LINES_SQL = """
    SELECT l_orderkey, l_linenumber, l_returnflag, l_linestatus FROM lake_lineitem
    WHERE (l_returnflag = 'R' AND l_receiptdate > l_commitdate)
       OR (l_linestatus <> 'F' AND l_shipdate > l_commitdate)"""


def late_returned_or_open_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items that were received late and returned, or are open and shipped after their commit date."""
    is_returned_and_late = (col("l_returnflag") == "R") & expr(
        "l_receiptdate > l_commitdate"
    )
    is_open_and_late = (col("l_linestatus") != "F") & expr("l_shipdate > l_commitdate")
    line_items = TradeTables(spark, data_dir)["lineitem"]
    return line_items.filter(is_returned_and_late | is_open_and_late).select(
        *LINE_KEY, "l_returnflag", "l_linestatus"
    )


HIGH_DISCOUNT_LINES_SQL = """
    SELECT l_orderkey, l_linenumber, l_quantity, l_discount FROM lake_lineitem
    WHERE l_discount >= 0.08 AND l_discount <= 0.10 AND l_quantity >= 1 AND l_quantity <= 5"""


def high_discount_lines(
    spark: SparkSession,
    data_dir: str,
    discounts: tuple[Decimal, Decimal] = (Decimal("0.08"), Decimal("0.10")),
    quantities: tuple[int, int] = (1, 5),
) -> DataFrame:
    """Return line items with a high discount on a small quantity. Both ranges are inclusive."""
    return (
        TradeTables(spark, data_dir)["lineitem"]
        .filter(
            col("l_discount").between(*discounts)
            & col("l_quantity").between(*quantities)
        )
        .select(*LINE_KEY, "l_quantity", "l_discount")
    )


AIR_FREIGHT_SQL = """
    SELECT l_shipmode, count(*) AS line_count, sum(l_quantity) AS quantity FROM lake_lineitem
    WHERE l_shipmode IN ('AIR', 'AIR REG', 'REG AIR', 'air')
    GROUP BY ALL"""


def air_freight(
    spark: SparkSession, data_dir: str, modes: Sequence[str] = AIR_MODES
) -> DataFrame:
    """Return the line item count and total quantity for each air freight ship mode variant."""
    return (
        TradeTables(spark, data_dir)["lineitem"]
        .filter(col("l_shipmode").isin(*modes))
        .groupBy("l_shipmode")
        .agg(count("*").alias("line_count"), exact_sum("l_quantity").alias("quantity"))
    )


GRAND_TOTALS_SQL = """
    SELECT count(*) AS line_count, sum(l_extendedprice::DECIMAL(30,2) * (1 - l_discount)) AS revenue,
           sum(l_quantity)::DOUBLE / count(l_quantity) AS mean_quantity
    FROM lake_lineitem"""


def grand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all line items into one row with their count, total revenue and mean quantity."""
    return TradeTables(spark, data_dir)["lineitem"].agg(
        count("*").alias("line_count"),
        total_revenue().alias("revenue"),
        mean("l_quantity").alias("mean_quantity"),
    )


RETURNS_BY_SHIP_MODE_SQL = """
    SELECT l_shipmode, count(*) FILTER (l_returnflag = 'R') AS returned_lines,
           coalesce(sum(l_quantity) FILTER (l_returnflag = 'R'), 0) AS returned_quantity
    FROM lake_lineitem
    GROUP BY ALL"""


def returns_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and quantity of returned line items per ship mode, or zero for modes with no returns."""
    is_returned = col("l_returnflag") == "R"
    returned_quantity = when(
        is_returned & col("l_quantity").isNotNull(), col("l_quantity")
    ).otherwise(0)
    return (
        TradeTables(spark, data_dir)["lineitem"]
        .groupBy("l_shipmode")
        .agg(
            count_if(is_returned).alias("returned_lines"),
            exact_sum(returned_quantity).alias("returned_quantity"),
        )
    )


SUPPLIER_DISCOUNT_RATES_SQL = """
    SELECT l_suppkey,
           sum(l_extendedprice * l_discount)::DOUBLE / nullif(sum(l_extendedprice), 0)::DOUBLE AS discount_rate
    FROM lake_lineitem
    WHERE l_discount IS NOT NULL
    GROUP BY ALL"""


def supplier_discount_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's average discount rate, weighted by extended price."""
    discount_rate = ratio(
        expr("sum(l_extendedprice * l_discount)"), F.sum("l_extendedprice")
    )
    line_items = TradeTables(spark, data_dir)["lineitem"].filter(
        "l_discount IS NOT NULL"
    )
    return line_items.groupBy("l_suppkey").agg(discount_rate.alias("discount_rate"))


DUPLICATE_LINES_SQL = """
    SELECT l_orderkey, l_linenumber, count(*) AS copies FROM lake_lineitem GROUP BY ALL HAVING copies > 1"""


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate line item keys with their row counts."""
    line_items = TradeTables(spark, data_dir)["lineitem"]
    return (
        line_items.groupBy(*LINE_KEY)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )


ORDERS_BY_LINE_COUNT_SQL = """
    SELECT line_count, count(*) AS order_count
    FROM (SELECT count(*) AS line_count FROM lake_lineitem GROUP BY l_orderkey)
    GROUP BY ALL"""


def orders_by_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by their number of line items."""
    line_counts = (
        TradeTables(spark, data_dir)["lineitem"]
        .groupBy("l_orderkey")
        .agg(count("*").alias("line_count"))
    )
    return line_counts.groupBy("line_count").agg(count("*").alias("order_count"))


BUSIEST_DAYS_SQL = """
    WITH daily (ship_mode, day, lines) AS (
        SELECT l_shipmode, l_shipdate, count(*) FROM lake_lineitem WHERE l_shipdate IS NOT NULL GROUP BY ALL
    )
    SELECT ship_mode, count(day) AS active_days, max(lines) AS peak_lines FROM daily GROUP BY ALL"""


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of active days and the peak daily line item count per ship mode."""
    line_items = TradeTables(spark, data_dir)["lineitem"].filter(
        "l_shipdate IS NOT NULL"
    )
    daily_counts = (
        line_items.groupBy("l_shipmode", "l_shipdate")
        .count()
        .toDF("ship_mode", "day", "lines")
    )
    return daily_counts.groupBy("ship_mode").agg(
        count("day").alias("active_days"), F.max("lines").alias("peak_lines")
    )


LEAD_TIMES_SQL = """
    SELECT l_orderkey, l_linenumber, o_orderpriority, (l_shipdate - o_orderdate)::INT AS lead_days
    FROM lake_lineitem JOIN lake_orders ON o_orderkey = l_orderkey"""


def lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from order to shipment for each line item with a matching order."""
    tables = TradeTables(spark, data_dir)
    return (
        tables["lineitem"]
        .join(tables["orders"], expr("l_orderkey = o_orderkey"))
        .select(
            *LINE_KEY,
            "o_orderpriority",
            datediff("l_shipdate", "o_orderdate").alias("lead_days"),
        )
    )


LINE_MARGINS_SQL = """
    SELECT l_orderkey, l_linenumber,
           l_extendedprice::DECIMAL(30,2) * (1 - l_discount) - ps_supplycost * l_quantity AS margin
    FROM lake_lineitem JOIN lake_partsupp ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey"""


def line_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue minus supply cost for each line item with a matching ``partsupp`` row."""
    tables = TradeTables(spark, data_dir)
    margin = revenue() - expr("ps_supplycost * l_quantity")
    return (
        tables["lineitem"]
        .join(
            tables["partsupp"],
            expr("l_partkey = ps_partkey AND l_suppkey = ps_suppkey"),
        )
        .select(*LINE_KEY, margin.cast("decimal(38,4)").alias("margin"))
    )


ENRICHED_LINES_SQL = """
    SELECT l_orderkey, l_linenumber, p_name, s_name
    FROM lake_lineitem
    LEFT JOIN lake_part ON p_partkey = l_partkey
    LEFT JOIN lake_supplier ON s_suppkey = l_suppkey
    WHERE p_partkey IS NOT NULL AND s_suppkey IS NOT NULL"""


def enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich line items with part and supplier names, dropping rows where either lookup has no match."""
    tables = TradeTables(spark, data_dir)
    return (
        tables["lineitem"]
        .join(tables["part"], expr("l_partkey = p_partkey"))
        .join(tables["supplier"], expr("l_suppkey = s_suppkey"))
        .select(*LINE_KEY, "p_name", "s_name")
    )


SHIP_MODE_MISMATCHES_SQL = """
    SELECT l_orderkey, l_linenumber, l_shipmode, p_size
    FROM lake_lineitem JOIN lake_part ON p_partkey = l_partkey
    WHERE CASE l_shipmode WHEN 'MAIL' THEN p_size > 40 WHEN 'SHIP' THEN p_size < 5 END"""


def ship_mode_mismatches(
    spark: SparkSession, data_dir: str, bulky: int = 40, tiny: int = 5
) -> DataFrame:
    """Return line items with a part size above ``bulky`` sent by mail, or below ``tiny`` sent by ship."""
    tables = TradeTables(spark, data_dir)
    keys_match = expr("l_partkey = p_partkey")
    mode = col("l_shipmode")
    size = col("p_size")
    # Catalyst factors the common equality predicate out of the OR, so this stays an equi-join.
    join_condition = (keys_match & (mode == "MAIL") & (size > bulky)) | (
        keys_match & (mode == "SHIP") & (size < tiny)
    )
    return (
        tables["lineitem"]
        .join(tables["part"], join_condition)
        .select(*LINE_KEY, "l_shipmode", "p_size")
    )


SOLE_RETURNED_SUPPLIERS_SQL = """
    SELECT DISTINCT l_orderkey, l_suppkey
    FROM lake_lineitem own
    SEMI JOIN lake_lineitem other ON other.l_orderkey = own.l_orderkey AND other.l_suppkey <> own.l_suppkey
    ANTI JOIN lake_lineitem back
        ON back.l_orderkey = own.l_orderkey AND back.l_suppkey <> own.l_suppkey AND back.l_returnflag = 'R'
    WHERE own.l_returnflag = 'R'"""


def sole_returned_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multi-supplier orders where exactly one supplier had returns, along with that supplier.

    Comparing the min and max supplier keys detects multiple suppliers without a self-join.
    """
    return (
        TradeTables(spark, data_dir)["lineitem"]
        .withColumn("returned_to", expr("if(l_returnflag = 'R', l_suppkey, NULL)"))
        .groupBy("l_orderkey")
        .agg(
            expr(
                "min(l_suppkey) < max(l_suppkey) AND min(returned_to) = max(returned_to) AS alone"
            ),
            F.min("returned_to").alias("supplier"),
        )
        .filter("alone")
        .selectExpr("l_orderkey", "supplier AS l_suppkey")
    )
