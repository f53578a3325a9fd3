"""Management report jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from joinery.functions import metrics as m
from joinery.model import DEFAULT_AS_OF, Snapshot
from joinery.operators import reports as r
from joinery.operators import sales


def production_cost_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Quantity in production and its cost per year, month and category, newest first."""
    s = Snapshot(spark, root)
    return r.production_cost_by_category(s.production_orders, s.products, s.categories,
                                         s.product_elements, s.parts)


def projected_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stock plus quantity in production per (name, stock) pair."""
    s = Snapshot(spark, root)
    return r.projected_stock(s.products, s.production_orders)


def production_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Hours and estimated finish of each open production order, oldest first."""
    s = Snapshot(spark, root)
    return r.production_schedule(s.production_orders, s.products)


def capacity_overload_days(spark: SparkSession, root: str) -> DataFrame:
    """Production dates booked beyond 160 shop hours."""
    s = Snapshot(spark, root)
    return r.capacity_overload_days(s.production_orders, s.products)


def unshippable_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines asking for more than current stock, with the shortfall."""
    s = Snapshot(spark, root)
    return r.unshippable_order_lines(s.order_details, s.shop_orders, s.products)


def weekly_category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units, whole-order revenue and line revenue per category, year and week."""
    s = Snapshot(spark, root)
    return r.weekly_category_sales(s.shop_orders, s.order_lines(), s.products, s.categories)


def category_sales_margin(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost of units sold and gross margin per category, year and month."""
    s = Snapshot(spark, root)
    return r.category_sales_margin(s.shop_orders, s.order_lines(), s.products, s.categories,
                                   s.product_elements, s.parts)


def customer_summary(spark: SparkSession, root: str,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: name, order count, lifetime spend and days since the latest order."""
    s = Snapshot(spark, root)
    return r.customer_summary(s.customers, s.shop_orders, s.order_lines(), as_of)


def product_scorecard(spark: SparkSession, root: str,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per product: cost, price, units sold, rating, pending production and cover."""
    s = Snapshot(spark, root)
    return r.product_scorecard(s.products, s.product_elements, s.parts, s.order_lines(),
                               s.shop_orders, s.reviews, s.production_orders, as_of)


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Total revenue as each sales report and metric sees it."""
    s = Snapshot(spark, root)
    o, l, p = s.shop_orders, s.order_lines(), s.products
    totals = {
        "weekly_sales": sales.weekly_sales(o, l, p).select("total_revenue"),
        "monthly_sales": sales.monthly_sales(o, l, p).select("total_revenue"),
        "quarterly_sales": sales.quarterly_sales(o, l, p).select("total_revenue"),
        "yearly_sales": sales.yearly_sales(o, l, p).select("total_revenue"),
        "order_value": m.order_value(o, l).select("order_value"),
        "customer_total_spent": m.customer_total_spent(s.customers, o, l).select("total_spent"),
    }
    return r.revenue_reconciliation(totals)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month."""
    s = Snapshot(spark, root)
    return r.approx_order_value_quantiles(s.shop_orders, s.order_lines())


def approx_distinct_buyers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per product."""
    s = Snapshot(spark, root)
    return r.approx_distinct_buyers(s.raw("order_details"), s.shop_orders)


def quote_availability(spark: SparkSession, root: str) -> DataFrame:
    """Quote every distinct order request at a fixed 1.4 markup."""
    s = Snapshot(spark, root)
    return r.quote_availability(s.order_requests, s.products, s.product_elements, s.parts)


def parts_requirements(spark: SparkSession, root: str) -> DataFrame:
    """Parts needed by open production orders per part and date, with their cost."""
    s = Snapshot(spark, root)
    return r.parts_requirements(s.production_orders, s.product_elements, s.parts)


def inventory_value(spark: SparkSession, root: str) -> DataFrame:
    """Units on hand per category at current cost and price."""
    s = Snapshot(spark, root)
    return r.inventory_value(s.products, s.categories, s.product_elements, s.parts)


def supplier_spend(spark: SparkSession, root: str) -> DataFrame:
    """Parts that open production consumes, per supplier and month."""
    s = Snapshot(spark, root)
    return r.supplier_spend(s.production_orders, s.product_elements, s.parts, s.suppliers)


def customer_reorder_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days between consecutive orders of each customer, as a distribution per month."""
    return r.customer_reorder_gaps(Snapshot(spark, root).shop_orders)
