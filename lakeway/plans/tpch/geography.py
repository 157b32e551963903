"""Helpers for filtering suppliers and customers by nation and region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lakeway.sources.tables import TradeTables


def nations_by_name(tables: TradeTables, *names: str) -> DataFrame:
    """Return the nations whose name is in ``names``."""
    return tables["nation"].filter(col("n_name").isin(*names))


def nations_of_region(tables: TradeTables, region: str) -> DataFrame:
    """Return the nations in the named region."""
    regions = tables["region"].filter(col("r_name") == region)
    return tables["nation"].join(
        regions, expr("n_regionkey = r_regionkey"), "left_semi"
    )


def suppliers_in(tables: TradeTables, nations: DataFrame) -> DataFrame:
    """Inner join suppliers to ``nations`` on the nation key, keeping the nation columns."""
    return tables["supplier"].join(nations, expr("s_nationkey = n_nationkey"))


def customers_in(tables: TradeTables, nations: DataFrame) -> DataFrame:
    """Inner join customers to ``nations`` on the nation key, keeping the nation columns."""
    return tables["customer"].join(nations, expr("c_nationkey = n_nationkey"))
