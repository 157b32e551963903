"""TPC-H queries on prices, discounts and promotions."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, when

from lakeway.functions.money import exact_sum, ratio, total_revenue
from lakeway.functions.periods import Period, months, years
from lakeway.operators.pricing import (
    PRICING_CUTOFF,
    summarise_pricing,
    aggregate_by_rate,
)
from lakeway.sources.tables import TradeTables
from lakeway.workspace import checkpoint


def pricing_summary(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    shipped_by: date = PRICING_CUTOFF,
) -> DataFrame:
    """Aggregate quantities, prices, discounts and charges of shipped line items by return flag and line status."""
    summary = summarise_pricing(
        aggregate_by_rate(TradeTables(spark, data_dir)["lineitem"], shipped_by)
    )
    return summary.orderBy(
        asc_nulls_last("l_returnflag"), asc_nulls_last("l_linestatus")
    )


def forgone_discount_revenue(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    shipped: Period = years(1994),
    discounts: tuple[Decimal, Decimal] = (Decimal("0.05"), Decimal("0.07")),
    quantity_below: int = 24,
) -> DataFrame:
    """Compute the revenue lost to discounts in the given range on small-quantity line items."""
    return (
        TradeTables(spark, data_dir)["lineitem"]
        .filter(shipped.contains("l_shipdate"))
        .filter(
            col("l_discount").between(*discounts) & (col("l_quantity") < quantity_below)
        )
        .agg(exact_sum(expr("l_extendedprice * l_discount"), 4).alias("revenue"))
    )


def promotion_effect(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    shipped: Period = months(1995, 9),
    type_prefix: str = "PROMO",
) -> DataFrame:
    """Compute the percentage of a period's revenue that came from promotional parts."""
    tables = TradeTables(spark, data_dir)
    promo_revenue = when(
        col("p_type").startswith(type_prefix), col("revenue")
    ).otherwise(0)
    return (
        tables["lineitem"]
        .filter(shipped.contains("l_shipdate"))
        .groupBy("l_partkey")
        .agg(total_revenue().alias("revenue"))
        .join(tables["part"], expr("l_partkey = p_partkey"))
        .agg(
            (100 * ratio(F.sum(promo_revenue), F.sum("revenue"))).alias("promo_revenue")
        )
    )


def small_quantity_revenue(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    brand: str = "Brand#23",
    container: str = "MED BOX",
    share_of_mean: Decimal = Decimal("0.2"),
    years_covered: int = 7,
) -> DataFrame:
    """Compute average yearly revenue from line items below ``share_of_mean`` of their part's mean quantity."""
    tables = TradeTables(spark, data_dir)
    parts = tables["part"].filter(
        (col("p_brand") == brand) & (col("p_container") == container)
    )
    # Pre-aggregation limits each window partition to one row per distinct quantity, regardless of line item count.
    part_window = Window.partitionBy("l_partkey")
    return (
        tables["lineitem"]
        .filter("l_quantity IS NOT NULL")
        .join(
            checkpoint(parts.select("p_partkey")).lookup,
            expr("l_partkey = p_partkey"),
            "left_semi",
        )
        .groupBy("l_partkey", "l_quantity")
        .agg(count("*").alias("lines"), F.sum("l_extendedprice").alias("price"))
        .withColumn("part_lines", F.sum("lines").over(part_window))
        .withColumn("part_quantity", expr("sum(l_quantity * lines)").over(part_window))
        .filter(expr("l_quantity * part_lines") < col("part_quantity") * share_of_mean)
        .agg((F.sum("price").cast("double") / years_covered).alias("avg_yearly"))
    )


@dataclass(frozen=True)
class BrandFilter:
    """A filter on brand, containers, and inclusive ranges of order quantity and part size."""

    brand: str
    containers: tuple[str, ...]
    quantities: tuple[int, int]
    sizes: tuple[int, int]

    def matches(self) -> Column:
        """Return the filter predicate for a line item joined to its part."""
        return (
            (col("p_brand") == self.brand)
            & col("p_container").isin(*self.containers)
            & col("l_quantity").between(*self.quantities)
            & col("p_size").between(*self.sizes)
        )


# The three TPC-H Q19 filters: brand, containers, quantity range, size range.
BRAND_FILTERS = (
    BrandFilter(
        "Brand#12", ("SM CASE", "SM BOX", "SM PACK", "SM PKG"), (1, 11), (1, 5)
    ),
    BrandFilter(
        "Brand#23", ("MED BAG", "MED BOX", "MED PKG", "MED PACK"), (10, 20), (1, 10)
    ),
    BrandFilter(
        "Brand#34", ("LG CASE", "LG BOX", "LG PACK", "LG PKG"), (20, 30), (1, 15)
    ),
)


def bundle_revenue(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    bundles: Sequence[BrandFilter] = BRAND_FILTERS,
    ship_modes: Sequence[str] = ("AIR", "AIR REG"),
    instruction: str = "DELIVER IN PERSON",
) -> DataFrame:
    """Compute revenue from line items matching any brand filter and the given ship modes and instruction."""
    tables = TradeTables(spark, data_dir)
    return (
        tables["lineitem"]
        .filter(
            col("l_shipmode").isin(*ship_modes) & (col("l_shipinstruct") == instruction)
        )
        .join(tables["part"], expr("l_partkey = p_partkey"))
        .filter(
            reduce(operator.or_, (brand_filter.matches() for brand_filter in bundles))
        )
        .agg(total_revenue().alias("revenue"))
    )
