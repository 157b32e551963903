"""The pricing summary of line items, as a two-stage aggregation shared by the batch query and the streaming job.

Line items are pre-aggregated by discount and tax rate. The wide decimal products, which would dominate
the scan, are then computed once per rate instead of once per row, with exactly the same result.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from lakeway.functions.money import exact_sum, ratio

PRICING_CUTOFF = date(1998, 9, 2)


def aggregate_by_rate(
    line_items: DataFrame, cutoff_date: date = PRICING_CUTOFF
) -> DataFrame:
    """Aggregate batch or streaming ``line_items`` shipped by ``cutoff_date``, per flag, status, discount and tax."""
    return (
        line_items.filter(col("l_shipdate") <= cutoff_date)
        .groupBy("l_returnflag", "l_linestatus", "l_discount", "l_tax")
        .agg(
            F.sum("l_quantity").alias("quantity"),
            F.sum("l_extendedprice").alias("price"),
            count("l_quantity").alias("with_quantity"),
            count("l_extendedprice").alias("with_price"),
            count("*").alias("lines"),
        )
    )


def summarise_pricing(rate_totals: DataFrame) -> DataFrame:
    """Compute the unsorted pricing summary from the output of ``aggregate_by_rate``."""
    discount_count = expr("sum(lines) FILTER (WHERE l_discount IS NOT NULL)")
    return rate_totals.groupBy("l_returnflag", "l_linestatus").agg(
        exact_sum("quantity").alias("sum_qty"),
        exact_sum("price").alias("sum_base_price"),
        exact_sum(expr("price * (1 - l_discount)"), 4).alias("sum_disc_price"),
        exact_sum(expr("price * (1 - l_discount) * (1 + l_tax)"), 6).alias(
            "sum_charge"
        ),
        ratio(F.sum("quantity"), F.sum("with_quantity")).alias("avg_qty"),
        ratio(F.sum("price"), F.sum("with_price")).alias("avg_price"),
        ratio(expr("sum(l_discount * lines)"), discount_count).alias("avg_disc"),
        F.sum("lines").alias("count_order"),
    )
