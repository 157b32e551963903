"""TPC-H queries on suppliers, supply costs and inventory."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    desc_nulls_first,
    expr,
    rank,
)

from lakeway.functions.money import exact_sum, total_revenue
from lakeway.functions.periods import Period, quarter, years
from lakeway.plans.tpch.geography import (
    nations_by_name,
    nations_of_region,
    suppliers_in,
)
from lakeway.sources.tables import TradeTables
from lakeway.workspace import checkpoint


def cheapest_suppliers(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    size: int = 15,
    material: str = "BRASS",
    region: str = "EUROPE",
    top: int = 100,
) -> DataFrame:
    """Return each matching part's cheapest suppliers in a region, including ties, by descending account balance."""
    tables = TradeTables(spark, data_dir)
    parts = tables["part"].filter(
        (col("p_size") == size) & col("p_type").endswith(material)
    )
    return (
        tables["partsupp"]
        .filter("ps_supplycost IS NOT NULL")
        .join(parts, expr("ps_partkey = p_partkey"))
        .join(
            suppliers_in(tables, nations_of_region(tables, region)),
            expr("ps_suppkey = s_suppkey"),
        )
        # Spark also applies the rank limit map-side, so each task shuffles only its lowest-cost rows per part.
        .withColumn(
            "rank",
            rank().over(Window.partitionBy("p_partkey").orderBy("ps_supplycost")),
        )
        .filter("rank = 1")
        .orderBy(
            desc_nulls_first("s_acctbal"),
            "n_name",
            asc_nulls_last("s_name"),
            "p_partkey",
            "s_suppkey",
        )
        .select(
            "s_acctbal",
            "s_name",
            "n_name",
            "p_partkey",
            "p_mfgr",
            "s_address",
            "s_phone",
            "s_comment",
        )
        .limit(top)
    )


def important_stock(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    nation: str = "GERMANY",
    fraction: Decimal = Decimal("0.0001"),
) -> DataFrame:
    """Return parts that make up more than ``fraction`` of the stock value held by a nation's suppliers."""
    tables = TradeTables(spark, data_dir)
    suppliers = suppliers_in(tables, nations_by_name(tables, nation))
    stock = (
        tables["partsupp"]
        .join(suppliers, expr("ps_suppkey = s_suppkey"), "left_semi")
        .groupBy("ps_partkey")
        .agg(exact_sum(expr("ps_supplycost * ps_availqty")).alias("value"))
    )
    # Cross-multiply by integers to keep the comparison exact regardless of the fraction's decimal scale.
    numerator, denominator = fraction.as_integer_ratio()
    exceeds_threshold = (
        col("value") * denominator > stock.agg(F.sum("value")).scalar() * numerator
    )
    return stock.filter(exceeds_threshold).orderBy(desc("value"), "ps_partkey")


def top_suppliers(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    shipped: Period = quarter(1996, 1),
) -> DataFrame:
    """Return the supplier with the highest revenue in a period, including ties."""
    tables = TradeTables(spark, data_dir)
    revenues = (
        tables["lineitem"]
        .filter(shipped.contains("l_shipdate"))
        .groupBy("l_suppkey")
        .agg(total_revenue().alias("total_revenue"))
    )
    return (
        revenues.filter(
            col("total_revenue") == revenues.agg(F.max("total_revenue")).scalar()
        )
        # Use a null-safe join: plain equality would push a null filter into one use of the aggregate, preventing reuse.
        .join(tables["supplier"], expr("l_suppkey <=> s_suppkey"))
        .select("s_suppkey", "s_name", "s_address", "s_phone", "total_revenue")
        .orderBy("s_suppkey")
    )


def suppliers_per_part_group(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    excluded_brand: str = "Brand#45",
    excluded_type_prefix: str = "MEDIUM POLISHED",
    sizes: Sequence[int] = (49, 14, 23, 45, 19, 3, 36, 9),
    complaint: str = "%Customer%Complaints%",
) -> DataFrame:
    """Count distinct suppliers without complaints by part brand, type and size."""
    tables = TradeTables(spark, data_dir)
    parts = tables["part"].filter(
        (col("p_brand") != excluded_brand)
        & ~col("p_type").startswith(excluded_type_prefix)
        & col("p_size").isin(*sizes)
    )
    suppliers_with_complaints = tables["supplier"].filter(
        col("s_comment").like(complaint)
    )
    return (
        tables["partsupp"]
        .join(parts, expr("ps_partkey = p_partkey"))
        .join(suppliers_with_complaints, expr("ps_suppkey = s_suppkey"), "left_anti")
        .groupBy("p_brand", "p_type", "p_size")
        .agg(count_distinct("ps_suppkey").alias("supplier_cnt"))
        .orderBy(desc("supplier_cnt"), "p_brand", "p_type", "p_size")
    )


def overstocked_suppliers(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    name_prefix: str = "forest",
    shipped: Period = years(1994),
    nation: str = "CANADA",
) -> DataFrame:
    """Return a nation's suppliers whose stock of any matching part exceeds half the quantity they shipped."""
    tables = TradeTables(spark, data_dir)
    parts = checkpoint(
        tables["part"].filter(col("p_name").startswith(name_prefix)).select("p_partkey")
    ).lookup
    shipments = (
        tables["lineitem"]
        .filter(shipped.contains("l_shipdate"))
        .join(parts, expr("l_partkey = p_partkey"), "left_semi")
        .groupBy("l_partkey", "l_suppkey")
        .agg(F.sum("l_quantity").alias("shipped"))
    )
    overstocked_supplier_keys = (
        tables["partsupp"]
        .join(parts, expr("ps_partkey = p_partkey"), "left_semi")
        .join(shipments, expr("ps_partkey = l_partkey AND ps_suppkey = l_suppkey"))
        .filter("ps_availqty > 0.5 * shipped")
        .select("ps_suppkey")
        .distinct()
    )
    return (
        suppliers_in(tables, nations_by_name(tables, nation))
        .join(overstocked_supplier_keys, expr("s_suppkey = ps_suppkey"), "left_semi")
        .select("s_name", "s_address")
        .orderBy(asc_nulls_last("s_name"), asc_nulls_last("s_address"))
    )
