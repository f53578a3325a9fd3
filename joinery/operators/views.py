"""Row-level views of the shop: orders with names, bills of materials, reviews.

All joins are inner: a row whose order, customer, product or part is missing
drops out. ``lines`` arguments must hold one row per line id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.functions.expressions import full_name, line_total
from joinery.functions.metrics import parts_cost_by_product


def _names(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))


def customer_lines(orders: DataFrame, customers: DataFrame, lines: DataFrame,
                   products: DataFrame) -> DataFrame:
    """Order lines with their order, the order's customer and the product name."""
    o = orders.select(F.col("id").alias("order_id"), "customer_id", "order_date")
    c = customers.select(F.col("id").alias("customer_id"), "first_name", "last_name")
    return (lines.withColumnRenamed("id", "line_id")
            .join(o, "order_id", "inner")
            .join(c, "customer_id", "inner")
            .join(_names(products), "product_id", "inner"))


def orders_summary(orders, customers, lines, products) -> DataFrame:
    """One priced row per order line with customer and product names."""
    return customer_lines(orders, customers, lines, products).select(
        "line_id", "order_id", "order_date", "customer_id",
        full_name().alias("customer_name"), "product_name", "quantity",
        F.col("unit_price").alias("base_unit_price"), "discount",
        line_total().alias("final_line_total"))


def customer_order_history(orders, customers, lines, products) -> DataFrame:
    """Every customer's ordered products and quantities by order, without prices."""
    return customer_lines(orders, customers, lines, products).select(
        "line_id", "customer_id", "first_name", "last_name", "order_id", "order_date",
        "product_name", "quantity")


def purchase_history(orders, customers, lines, products) -> DataFrame:
    """Priced purchase lines per customer, newest order first, undated last."""
    return (customer_lines(orders, customers, lines, products)
            .select("line_id", full_name().alias("customer_name"), "order_date", "product_name",
                    "quantity", F.col("unit_price").alias("base_unit_price"), "discount",
                    line_total().alias("line_total"))
            .orderBy(F.col("order_date").desc_nulls_last(), "line_id"))


def product_sales_volume(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units ordered per product that has lines, whether or not the order exists."""
    sold = lines.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("total_sold"))
    return sold.join(_names(products), "product_id", "inner").select(
        "product_id", "product_name", "total_sold")


def product_cost_breakdown(products: DataFrame, elements: DataFrame, parts: DataFrame) -> DataFrame:
    """Labour, parts and total cost of each product with a priced bill of materials."""
    costs = parts_cost_by_product(elements, parts)
    p = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                        F.col("labor_price").alias("labor_cost"))
    return (p.join(costs, "product_id", "inner")
            .select("product_id", "product_name", "labor_cost", "parts_cost",
                    (F.col("labor_cost") + F.col("parts_cost")).alias("total_production_cost")))


def bill_of_materials(products: DataFrame, elements: DataFrame, parts: DataFrame) -> DataFrame:
    """One row per BOM entry whose product and part exist, with its cost."""
    pr = parts.select(F.col("id").alias("parts_id"), "part_name", "unit_price")
    return (elements.withColumnRenamed("id", "bom_id")
            .join(_names(products), "product_id", "inner")
            .join(pr, "parts_id", "inner")
            .select("bom_id", "product_id", "product_name", "part_name", "quantity", "unit_price",
                    (F.col("quantity").cast("double") * F.col("unit_price")).alias("part_total_cost")))


def production_plan(production_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Open production orders with product names."""
    return (production_orders.withColumnRenamed("id", "production_order_id")
            .join(_names(products), "product_id", "inner")
            .select("production_order_id", "product_name", "quantity"))


def product_reviews(reviews: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Reviews with product and customer names; text kept exactly as written."""
    c = customers.select(F.col("id").alias("customer_id"), full_name().alias("customer_name"))
    return (reviews.withColumnRenamed("id", "review_id")
            .join(_names(products), "product_id", "inner")
            .join(c, "customer_id", "inner")
            .select("review_id", "product_name", "customer_name", "rating", "review"))


def supplier_parts_cost(parts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Supplier price list: supplier name, part name and unit price."""
    s = suppliers.select(F.col("id").alias("supplier_id"), "supplier_name")
    return (parts.join(s, "supplier_id", "inner")
            .select("supplier_id", "supplier_name", F.col("id").alias("part_id"), "part_name",
                    "unit_price"))


def shipments_status(shipments: DataFrame, orders: DataFrame, shippers: DataFrame,
                     addresses: DataFrame) -> DataFrame:
    """Each shipment's order, carrier and destination city and country.

    The destination is the shipment's address, which need not belong to the
    ordering customer.
    """
    sh = shippers.select(F.col("id").alias("shipper_id"), "shipper_name")
    a = addresses.select(F.col("id").alias("address_id"), "city", "country")
    o = orders.select(F.col("id").alias("order_id"))
    return (shipments.withColumnRenamed("id", "shipment_id")
            .join(o, "order_id", "inner")
            .join(sh, "shipper_id", "inner")
            .join(a, "address_id", "inner")
            .select("shipment_id", "order_id", "shipper_name", "city", "country"))


# DuckDB statements of the views over the raw tables, used to test them.
_LINES = ("(SELECT DISTINCT id, product_id, order_id, quantity, unit_price, discount "
          "FROM order_details)")
_TOTAL = "CAST(l.quantity AS DOUBLE) * l.unit_price * (1.0 - CAST(l.discount AS DOUBLE) / 100.0)"
_CUSTOMER_LINES = f"""
FROM {_LINES} l
JOIN shop_orders o ON o.id = l.order_id
JOIN customers c ON c.id = o.customer_id
JOIN products p ON p.id = l.product_id
"""
ORDERS_SUMMARY_SQL = f"""
SELECT l.id AS line_id, l.order_id, o.order_date, o.customer_id,
       c.first_name || ' ' || c.last_name AS customer_name, p.name AS product_name, l.quantity,
       l.unit_price AS base_unit_price, l.discount, {_TOTAL} AS final_line_total
{_CUSTOMER_LINES}
"""
CUSTOMER_ORDER_HISTORY_SQL = f"""
SELECT l.id AS line_id, o.customer_id, c.first_name, c.last_name, l.order_id, o.order_date,
       p.name AS product_name, l.quantity
{_CUSTOMER_LINES}
"""
PURCHASE_HISTORY_SQL = f"""
SELECT l.id AS line_id, c.first_name || ' ' || c.last_name AS customer_name, o.order_date,
       p.name AS product_name, l.quantity, l.unit_price AS base_unit_price, l.discount,
       {_TOTAL} AS line_total
{_CUSTOMER_LINES}
ORDER BY o.order_date DESC NULLS LAST
"""
PRODUCT_SALES_VOLUME_SQL = f"""
SELECT l.product_id, p.name AS product_name, CAST(SUM(l.quantity) AS BIGINT) AS total_sold
FROM {_LINES} l JOIN products p ON p.id = l.product_id GROUP BY l.product_id, p.name
"""
PRODUCT_COST_BREAKDOWN_SQL = """
SELECT p.id AS product_id, p.name AS product_name, p.labor_price AS labor_cost, c.parts_cost,
       p.labor_price + c.parts_cost AS total_production_cost
FROM products p JOIN (
  SELECT pe.product_id, SUM(CAST(pe.quantity AS DOUBLE) * pr.unit_price) AS parts_cost
  FROM product_elements pe JOIN parts pr ON pr.id = pe.parts_id GROUP BY pe.product_id
) c ON c.product_id = p.id
"""
BILL_OF_MATERIALS_SQL = """
SELECT pe.id AS bom_id, pe.product_id, p.name AS product_name, pr.part_name, pe.quantity,
       pr.unit_price, CAST(pe.quantity AS DOUBLE) * pr.unit_price AS part_total_cost
FROM product_elements pe JOIN products p ON p.id = pe.product_id JOIN parts pr ON pr.id = pe.parts_id
"""
PRODUCTION_PLAN_SQL = """
SELECT co.id AS production_order_id, p.name AS product_name, co.quantity
FROM production_orders co JOIN products p ON p.id = co.product_id
"""
PRODUCT_REVIEWS_SQL = """
SELECT r.id AS review_id, p.name AS product_name, c.first_name || ' ' || c.last_name AS customer_name,
       r.rating, r.review
FROM reviews r JOIN products p ON p.id = r.product_id JOIN customers c ON c.id = r.customer_id
"""
