"""Questions about the shop's future: who comes back, and what hangs on a supplier."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order, how many customers order again in each later month.

    Returns cohort_year, cohort_month, months_since the first order's month,
    cohort_size, active_customers, orders and retention (active_customers /
    cohort_size). Months without orders of the cohort have no row, and undated orders don't count.
    """
    month = (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month")
    # A customer's orders are counted per month first, so one with very many is few rows.
    active = orders.filter("order_date is not null").groupBy("customer_id", month).agg(F.count("*").alias("orders"))
    cohorts = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    counts = (cohorts.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since"))
              .agg(F.count("*").alias("active_customers"), F.sum("orders").alias("orders")))
    # Everyone ordered in the first month, so that row has the size of the cohort.
    size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"), (F.col("cohort") % 12 + 1).alias("cohort_month"), "months_since",
        "cohort_size", "active_customers", "orders", (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def supplier_outage(parts: DataFrame, elements: DataFrame, products: DataFrame, suppliers: DataFrame, lines: DataFrame,
                    orders: DataFrame, production: DataFrame, as_of: dt.date) -> DataFrame:
    """What stops if a supplier fails: the products that need its parts, their sales and open production.

    Returns, per supplier that a product depends on, supplier_id, supplier_name
    (NULL if unknown), products, out_of_stock, units_ordered in the twelve months
    before ``as_of`` and open_units. A product counts once per supplier. Lines repeated
    under one id count once.
    """
    year_ago = as_of.replace(year=as_of.year - 1) if (as_of.month, as_of.day) != (2, 29) else as_of.replace(year=as_of.year - 1, day=28)
    recent = (orders.filter((F.col("order_date") >= F.lit(year_ago)) & (F.col("order_date") < F.lit(as_of)))
              .select(F.col("id").alias("order_id")))
    ordered = (lines.filter("quantity > 0").join(recent, "order_id").dropDuplicates(["id"])
               .groupBy("product_id").agg(F.sum("quantity").alias("units_ordered")))
    in_work = production.groupBy("product_id").agg(F.sum("quantity").alias("open_units"))
    facts = (products.select(F.col("id").alias("product_id"), (F.col("current_stock") <= 0).alias("empty"))
             .join(ordered, "product_id", "left").join(in_work, "product_id", "left"))
    needs = elements.join(parts.select(F.col("id").alias("parts_id"), "supplier_id"), "parts_id").select("supplier_id", "product_id").distinct()
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("units_ordered", "open_units")]
    return (needs.join(facts, "product_id").groupBy("supplier_id")
            .agg(F.count("*").alias("products"), F.count_if("empty").alias("out_of_stock"), *totals)
            .join(suppliers.select(F.col("id").alias("supplier_id"), "supplier_name"), "supplier_id", "left")
            .select("supplier_id", "supplier_name", "products", "out_of_stock", "units_ordered", "open_units"))


# DuckDB statements of the same results, used to test them.
CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT customer_id, date_trunc('month', order_date) AS m, date_trunc('month', MIN(order_date) OVER (PARTITION BY customer_id)) AS c
           FROM shop_orders WHERE order_date IS NOT NULL),
s AS (SELECT c, COUNT(DISTINCT customer_id) AS size FROM o GROUP BY 1)
SELECT year(c)::INT AS cohort_year, month(c)::INT AS cohort_month, date_diff('month', c, m)::INT AS months_since, ANY_VALUE(size) AS cohort_size,
       COUNT(DISTINCT customer_id) AS active_customers, COUNT(*) AS orders, COUNT(DISTINCT customer_id) / ANY_VALUE(size)::DOUBLE AS retention
FROM o JOIN s USING (c) GROUP BY c, m
"""
SUPPLIER_OUTAGE_SQL = """
WITH d AS (SELECT DISTINCT supplier_id, product_id FROM product_elements e JOIN parts ON parts.id = parts_id),
u AS (SELECT product_id, SUM(quantity) AS n FROM (SELECT DISTINCT * FROM order_details) l JOIN shop_orders o ON o.id = order_id
      WHERE quantity > 0 AND order_date >= DATE '2025-01-01' AND order_date < DATE '2026-01-01' GROUP BY 1),
w AS (SELECT product_id, SUM(quantity) AS n FROM production_orders GROUP BY 1)
SELECT d.supplier_id, (SELECT MAX(supplier_name) FROM suppliers s WHERE s.id = d.supplier_id) AS supplier_name, COUNT(*) AS products,
       COUNT(*) FILTER (current_stock <= 0) AS out_of_stock, COALESCE(SUM(u.n), 0)::BIGINT AS units_ordered, COALESCE(SUM(w.n), 0)::BIGINT AS open_units
FROM d JOIN products p ON p.id = d.product_id LEFT JOIN u ON u.product_id = p.id LEFT JOIN w ON w.product_id = p.id GROUP BY 1
"""
