"""Keyed metric jobs: one row per product, order or customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from joinery.functions import metrics as m
from joinery.model import DEFAULT_AS_OF, Snapshot


def production_cost(spark: SparkSession, root: str) -> DataFrame:
    """Labour plus bill-of-materials parts at current part prices, per product."""
    s = Snapshot(spark, root)
    return m.production_cost(s.products, s.product_elements, s.parts).select(
        "product_id", "production_cost")


def current_price(spark: SparkSession, root: str) -> DataFrame:
    """Production cost times margin (1.0 when NULL), per product."""
    s = Snapshot(spark, root)
    return m.current_price(s.products, s.product_elements, s.parts)


def order_value(spark: SparkSession, root: str) -> DataFrame:
    """Discounted value of every order at stored line prices."""
    s = Snapshot(spark, root)
    return m.order_value(s.shop_orders, s.order_lines())


def customer_total_spent(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime spend of every customer."""
    s = Snapshot(spark, root)
    return m.customer_total_spent(s.customers, s.shop_orders, s.order_lines())


def daily_production_load(spark: SparkSession, root: str) -> DataFrame:
    """Shop hours booked per production date."""
    s = Snapshot(spark, root)
    return m.daily_production_load(s.production_orders, s.products)


def average_rating(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per product to two decimals."""
    s = Snapshot(spark, root)
    return m.average_rating(s.products, s.reviews)


def order_shippable(spark: SparkSession, root: str) -> DataFrame:
    """Whether each order's lines all fit within current stock."""
    s = Snapshot(spark, root)
    return m.order_shippable(s.shop_orders, s.raw("order_details"), s.products)


def stock_coverage_days(spark: SparkSession, root: str,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Days of stock left at the last 30 days' sales rate, per product."""
    s = Snapshot(spark, root)
    return m.stock_coverage_days(s.products, s.raw("order_details"), s.shop_orders, as_of)


def pending_production(spark: SparkSession, root: str) -> DataFrame:
    """Open production quantity per product."""
    s = Snapshot(spark, root)
    return m.pending_production(s.products, s.production_orders)


def days_since_last_order(spark: SparkSession, root: str,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Calendar days since each customer's latest order."""
    s = Snapshot(spark, root)
    return m.days_since_last_order(s.customers, s.shop_orders, as_of)
