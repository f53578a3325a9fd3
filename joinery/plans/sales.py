"""Sales report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from joinery.model import Snapshot
from joinery.operators import sales


def _inputs(spark: SparkSession, root: str):
    s = Snapshot(spark, root)
    return s.shop_orders, s.order_lines(), s.products


def weekly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per year, Sunday-based week and product name."""
    return sales.weekly_sales(*_inputs(spark, root))


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per year, month and product name."""
    return sales.monthly_sales(*_inputs(spark, root))


def quarterly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per year, quarter and product name."""
    return sales.quarterly_sales(*_inputs(spark, root))


def yearly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue per year and product name."""
    return sales.yearly_sales(*_inputs(spark, root))


def top_products_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling product names by revenue in each month, ties included."""
    return sales.top_products_monthly(sales.monthly_sales(*_inputs(spark, root)))
