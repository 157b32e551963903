"""Reports on orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    desc_nulls_first,
    expr,
    lit,
    when,
    year,
)

from lakeway.functions.money import exact_sum, mean
from lakeway.operators.numbering import number_rows
from lakeway.operators.relational import first_per_key
from lakeway.sources.tables import TradeTables
from lakeway.workspace import checkpoint


def _latest_first_ordering() -> list[Column]:
    return [
        desc_nulls_first("o_orderdate"),
        asc_nulls_last("o_orderpriority"),
        desc_nulls_first("o_totalprice"),
        asc("o_orderkey"),
    ]


RANKED_ORDERS_SQL = """
    SELECT o_orderkey,
           row_number() OVER (ORDER BY o_orderdate DESC NULLS FIRST, o_orderpriority NULLS LAST,
                                       o_totalprice DESC NULLS FIRST, o_orderkey) AS row_no,
           o_orderdate, o_orderpriority, o_totalprice
    FROM lake_orders
    ORDER BY row_no"""


def ranked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by date (latest first), priority and price, sorting null as the largest value."""
    columns = ["o_orderdate", "o_orderpriority", "o_totalprice"]
    orders = TradeTables(spark, data_dir)["orders"].select("o_orderkey", *columns)
    return number_rows(orders, _latest_first_ordering(), "row_no").frame.select(
        "o_orderkey", "row_no", *columns
    )


ORDER_PAGE_SQL = f"SELECT * EXCLUDE (row_no) FROM ({RANKED_ORDERS_SQL}) ORDER BY row_no LIMIT 50 OFFSET 100"


def order_page(
    spark: SparkSession, data_dir: str, limit: int = 50, offset: int = 100
) -> DataFrame:
    """Return one page of ``ranked_orders``, avoiding a full sort for small offsets."""
    orders = TradeTables(spark, data_dir)["orders"]
    projected = orders.select(
        "o_orderkey", "o_orderdate", "o_orderpriority", "o_totalprice"
    )
    return projected.orderBy(*_latest_first_ordering()).offset(offset).limit(limit)


TOP_ORDERS_BY_PRICE_SQL = """
    SELECT o_orderkey, o_custkey, o_totalprice FROM lake_orders
    WHERE o_totalprice IS NOT NULL
    ORDER BY o_totalprice DESC, o_orderkey
    LIMIT 25"""


def dearest_orders(spark: SparkSession, data_dir: str, top: int = 25) -> DataFrame:
    """Return the highest-priced orders, excluding null prices."""
    priced_orders = TradeTables(spark, data_dir)["orders"].filter(
        "o_totalprice IS NOT NULL"
    )
    sorted_orders = priced_orders.orderBy(desc("o_totalprice"), "o_orderkey")
    return sorted_orders.select("o_orderkey", "o_custkey", "o_totalprice").limit(top)


FIRST_ORDERS_SQL = """
    SELECT DISTINCT ON (o_custkey) o_custkey, o_orderkey, o_orderdate, o_totalprice FROM lake_orders
    WHERE o_custkey IS NOT NULL
    ORDER BY o_custkey, o_orderdate NULLS LAST, o_orderkey"""


def first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's earliest order."""
    orders = TradeTables(spark, data_dir)["orders"].filter("o_custkey IS NOT NULL")
    projected = orders.select("o_custkey", "o_orderkey", "o_orderdate", "o_totalprice")
    return first_per_key(projected, ["o_custkey"], ["o_orderdate", "o_orderkey"])


ORDER_BOOK_SQL = """
    SELECT o_orderstatus, o_orderpriority, count(*) AS order_count, sum(o_totalprice) AS total_price,
           sum(o_totalprice)::DOUBLE / count(o_totalprice) AS mean_price
    FROM lake_orders
    GROUP BY ALL"""


def order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count, total price and mean price by status and priority."""
    return (
        TradeTables(spark, data_dir)["orders"]
        .groupBy("o_orderstatus", "o_orderpriority")
        .agg(
            count("*").alias("order_count"),
            exact_sum("o_totalprice").alias("total_price"),
            mean("o_totalprice").alias("mean_price"),
        )
    )


ORDERS_PER_YEAR_SQL = """
    SELECT year(o_orderdate)::INT AS order_year, count(*) AS order_count, sum(o_totalprice) AS total_price
    FROM lake_orders
    GROUP BY ALL"""


def orders_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and total price by calendar year."""
    return (
        TradeTables(spark, data_dir)["orders"]
        .groupBy(year("o_orderdate").alias("order_year"))
        .agg(
            count("*").alias("order_count"),
            exact_sum("o_totalprice").alias("total_price"),
        )
    )


OPEN_ORDER_AGES_SQL = """
    SELECT o_orderkey, o_orderdate, (DATE '1998-12-01' - o_orderdate)::INT AS age_days FROM lake_orders
    WHERE o_orderstatus = 'O' AND o_orderdate <= DATE '1998-12-01'"""


def open_order_ages(
    spark: SparkSession, data_dir: str, as_of: str = "1998-12-01"
) -> DataFrame:
    """Compute each open order's age in days on ``as_of``, a date string."""
    as_of_date = lit(as_of).cast("date")
    return (
        TradeTables(spark, data_dir)["orders"]
        .filter((col("o_orderstatus") == "O") & (col("o_orderdate") <= as_of_date))
        .select(
            "o_orderkey",
            "o_orderdate",
            datediff(as_of_date, "o_orderdate").alias("age_days"),
        )
    )


SPECIAL_REQUESTS_SQL = """
    SELECT o_orderkey, o_orderpriority, o_comment FROM lake_orders
    WHERE regexp_matches(o_comment, 'special.*requests', 's') AND NOT ends_with(o_orderpriority, 'LOW')"""


def special_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders above low priority whose comment mentions special requests."""
    return (
        TradeTables(spark, data_dir)["orders"]
        .filter(
            col("o_comment").like("%special%requests%")
            & ~col("o_orderpriority").like("%LOW")
        )
        .select("o_orderkey", "o_orderpriority", "o_comment")
    )


ORDER_SIZE_CLASSES_SQL = """
    SELECT o_orderkey,
           CASE WHEN o_totalprice IS NULL THEN 'unpriced' WHEN o_totalprice < 50000 THEN 'small'
                WHEN o_totalprice < 250000 THEN 'medium' ELSE 'large' END AS size_class
    FROM lake_orders"""


def order_size_classes(
    spark: SparkSession, data_dir: str, medium: int = 50_000, large: int = 250_000
) -> DataFrame:
    """Classify each order by price as small, medium, large or unpriced."""
    price = col("o_totalprice")
    size_class = (
        when(price.isNull(), "unpriced")
        .when(price < medium, "small")
        .when(price < large, "medium")
    )
    orders = TradeTables(spark, data_dir)["orders"]
    return orders.select(
        "o_orderkey", size_class.otherwise("large").alias("size_class")
    )


CUSTOMERS_PER_CLERK_SQL = """
    SELECT o_clerk, count(DISTINCT o_custkey) AS customers FROM lake_orders GROUP BY ALL"""


def customers_per_clerk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct customer count for each clerk."""
    orders = TradeTables(spark, data_dir)["orders"]
    return orders.groupBy("o_clerk").agg(count_distinct("o_custkey").alias("customers"))


ORDERS_WITH_RETURNS_SQL = """
    SELECT o_orderkey, o_custkey, o_orderdate FROM lake_orders
    WHERE EXISTS (FROM lake_lineitem WHERE l_orderkey = o_orderkey AND l_returnflag = 'R')"""


def orders_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with at least one returned line item."""
    tables = TradeTables(spark, data_dir)
    returned_order_keys = (
        tables["lineitem"].filter("l_returnflag = 'R'").select("l_orderkey").distinct()
    )
    with_returns = tables["orders"].join(
        returned_order_keys, expr("o_orderkey = l_orderkey"), "left_semi"
    )
    return with_returns.select("o_orderkey", "o_custkey", "o_orderdate")


UNUSUALLY_LARGE_ORDERS_SQL = """
    SELECT o_orderkey, o_custkey, o_totalprice FROM lake_orders this
    WHERE (SELECT this.o_totalprice * count(o_totalprice) > 2 * sum(o_totalprice)
           FROM lake_orders WHERE o_custkey = this.o_custkey)"""


def unusually_large_orders(
    spark: SparkSession, data_dir: str, times_mean: int = 2
) -> DataFrame:
    """Return orders priced above ``times_mean`` times the customer's mean order price."""
    orders = TradeTables(spark, data_dir)["orders"]
    customer_stats = orders.groupBy("o_custkey").agg(
        count("o_totalprice").alias("priced"), F.sum("o_totalprice").alias("spent")
    )
    return (
        orders.join(checkpoint(customer_stats).lookup, "o_custkey")
        .filter(expr("o_totalprice * priced") > col("spent") * times_mean)
        .select("o_orderkey", "o_custkey", "o_totalprice")
    )
