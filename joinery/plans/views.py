"""Row-level view jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinery.model import Snapshot
from joinery.operators import views as v


def orders_summary(spark: SparkSession, root: str) -> DataFrame:
    """One priced row per order line with customer and product names."""
    s = Snapshot(spark, root)
    return v.orders_summary(s.shop_orders, s.customers, s.order_lines(), s.products)


def customer_order_history(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's ordered products and quantities by order."""
    s = Snapshot(spark, root)
    return v.customer_order_history(s.shop_orders, s.customers, s.order_lines(), s.products)


def purchase_history(spark: SparkSession, root: str) -> DataFrame:
    """Priced purchase lines, newest order first."""
    s = Snapshot(spark, root)
    return v.purchase_history(s.shop_orders, s.customers, s.order_lines(), s.products)


def product_sales_volume(spark: SparkSession, root: str) -> DataFrame:
    """Units ordered per product that sold at least one line."""
    s = Snapshot(spark, root)
    return v.product_sales_volume(s.order_details, s.products)


def product_cost_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Labour, parts and total cost per product with a bill of materials."""
    s = Snapshot(spark, root)
    return v.product_cost_breakdown(s.products, s.product_elements, s.parts)


def bill_of_materials(spark: SparkSession, root: str) -> DataFrame:
    """Every product's parts with quantity, unit price and cost."""
    s = Snapshot(spark, root)
    return v.bill_of_materials(s.products, s.product_elements, s.parts)


def production_plan(spark: SparkSession, root: str) -> DataFrame:
    """Open production orders with product names."""
    s = Snapshot(spark, root)
    return v.production_plan(s.production_orders, s.products)


def product_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews with product and customer names."""
    s = Snapshot(spark, root)
    return v.product_reviews(s.reviews, s.products, s.customers)


def supplier_parts_cost(spark: SparkSession, root: str) -> DataFrame:
    """Supplier price list."""
    s = Snapshot(spark, root)
    return v.supplier_parts_cost(s.parts, s.suppliers)


def shipments_status(spark: SparkSession, root: str) -> DataFrame:
    """Order, carrier and destination of every shipment; carriers are named on the shipments themselves."""
    s = Snapshot(spark, root)
    named = spark.read.parquet(f"{root}/shipments.parquet")
    shippers = named.groupBy(F.col("shipper_id").alias("id")).agg(F.max("shipper_name").alias("shipper_name"))
    return v.shipments_status(s.shipments, s.shop_orders, shippers, s.addresses)
