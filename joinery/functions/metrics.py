"""Keyed metrics: one row per key of the owning table.

Each metric is an aggregate over the detail table followed by one left join
to the key table, so a key without detail rows gets the metric's default and
the work is one partial-then-final aggregate rather than a lookup per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinery.functions.expressions import line_total
from joinery.model import DEFAULT_AS_OF, RATING_RANGE


def parts_cost_by_product(elements: DataFrame, parts: DataFrame) -> DataFrame:
    """Sum of quantity x part price per product over BOM rows whose part exists."""
    priced = elements.join(parts.select(F.col("id").alias("parts_id"), "unit_price"),
                           "parts_id", "inner")
    return (priced.groupBy("product_id")
            .agg(F.sum(F.col("quantity").cast("double") * F.col("unit_price")).alias("parts_cost")))


def production_cost(products: DataFrame, elements: DataFrame, parts: DataFrame) -> DataFrame:
    """Labour plus bill-of-materials parts cost for every product.

    A product without BOM rows costs its labour alone; repeated
    (product, part) pairs under two ids both count.
    """
    costs = parts_cost_by_product(elements, parts)
    return (products.select(F.col("id").alias("product_id"), "labor_price", "margin")
            .join(costs, "product_id", "left")
            .select("product_id",
                    (F.col("labor_price") + F.coalesce("parts_cost", F.lit(0.0)))
                    .alias("production_cost"),
                    "margin"))


def current_price(products: DataFrame, elements: DataFrame, parts: DataFrame) -> DataFrame:
    """Production cost times the product's margin, 1.0 when the margin is NULL."""
    cost = production_cost(products, elements, parts)
    return cost.select("product_id", price_expr().alias("current_price"))


def price_expr(cost: str = "production_cost", margin: str = "margin") -> Column:
    return F.col(cost) * F.coalesce(F.col(margin), F.lit(1.0))


def order_value(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Value of every order at stored prices after discount; 0 without counted lines.

    ``lines`` must hold one row per line id; NULL-discount lines add nothing.
    """
    values = lines.groupBy("order_id").agg(F.sum(line_total()).alias("value"))
    return (orders.select(F.col("id").alias("order_id"))
            .join(values, "order_id", "left")
            .select("order_id", F.coalesce("value", F.lit(0.0)).alias("order_value")))


def customer_total_spent(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Sum of order values over each customer's orders; 0 without orders."""
    values = lines.groupBy("order_id").agg(F.sum(line_total()).alias("value"))
    spent = (orders.select(F.col("id").alias("order_id"), "customer_id")
             .join(values, "order_id", "inner")
             .groupBy("customer_id").agg(F.sum("value").alias("spent")))
    return (customers.select(F.col("id").alias("customer_id"))
            .join(spent, "customer_id", "left")
            .select("customer_id", F.coalesce("spent", F.lit(0.0)).alias("total_spent")))


def hours_expr(quantity: str = "quantity", hours: str = "production_time_hours") -> Column:
    return F.col(quantity).cast("bigint") * F.col(hours).cast("bigint")


def daily_production_load(production_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Shop hours booked per production date; orders of unknown products add 0."""
    hours = products.select(F.col("id").alias("product_id"), "production_time_hours")
    return (production_orders.select("product_id", "quantity", "order_date")
            .join(hours, "product_id", "left")
            .groupBy("order_date")
            .agg(F.coalesce(F.sum(hours_expr()), F.lit(0)).cast("bigint").alias("load_hours")))


def average_rating(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean rating of reviews rated 1..5, rounded half away from zero; 0.00 without.

    The rounding is done in integer hundredths, (200 x total + n) div (2 x n),
    so it stays exact for any number of ratings.
    """
    lo, hi = RATING_RANGE
    stats = (reviews.filter(F.col("rating").between(lo, hi))
             .groupBy("product_id")
             .agg(F.sum("rating").alias("total"), F.count("rating").alias("n")))
    hundredths = F.expr("(total * 200 + n) div (n * 2)")
    mean = (hundredths.cast("decimal(5,0)") / F.lit(100)).cast("decimal(3,2)")
    return (products.select(F.col("id").alias("product_id"))
            .join(stats, "product_id", "left")
            .select("product_id",
                    F.coalesce(mean, F.lit(0).cast("decimal(3,2)")).alias("average_rating")))


def order_shippable(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """False if any line of a known product asks for more than its current stock.

    Repeated deliveries of a line cannot change an "any" test, so the lines
    need no de-duplication here.
    """
    stock = products.select(F.col("id").alias("product_id"), "current_stock")
    short = (lines.select("order_id", "product_id", "quantity")
             .join(stock, "product_id", "inner")
             .groupBy("order_id")
             .agg(F.bool_or(F.col("quantity") > F.col("current_stock")).alias("short")))
    return (orders.select(F.col("id").alias("order_id"))
            .join(short, "order_id", "left")
            .select("order_id", (~F.coalesce("short", F.lit(False))).alias("shippable")))


def recent_sales_start(as_of: dt.datetime, days: int = 30) -> dt.date:
    """First order date counted as sold within ``days`` before ``as_of``.

    An order date counts at midnight, so the boundary day counts only when
    ``as_of`` itself is at midnight.
    """
    cutoff = as_of - dt.timedelta(days=days)
    first = cutoff.date()
    if cutoff.time() != dt.time(0):
        first += dt.timedelta(days=1)
    return first


def coverage_expr(stock: str = "current_stock", sold: str = "sold") -> Column:
    """Days of cover: stock / (sold / 30 cut to six decimals), cut toward zero; 9999 unsold.

    Kept in integer micro-units, where ``div`` truncates toward zero, so the
    six-decimal cut and the final truncation are exact.
    """
    return F.expr(
        f"CASE WHEN coalesce({sold}, 0) = 0 THEN 9999 "
        f"ELSE CAST((CAST({stock} AS BIGINT) * 1000000) div "
        f"((CAST({sold} AS BIGINT) * 1000000) div 30) AS INT) END")


def stock_coverage_days(products: DataFrame, lines: DataFrame, orders: DataFrame,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Days of stock left at the sales rate of the 30 days before ``as_of``.

    Orders after ``as_of`` also count. Lines repeated under one id count once; they are looked for among the recent lines only.
    """
    start = recent_sales_start(as_of)
    recent = orders.filter(F.col("order_date") >= F.lit(start)).select(F.col("id").alias("order_id"))
    sold = (lines.select("id", "order_id", "product_id", "quantity")
            .join(recent, "order_id", "inner").dropDuplicates(["id"])
            .groupBy("product_id").agg(F.sum("quantity").alias("sold")))
    return (products.select(F.col("id").alias("product_id"), "current_stock")
            .join(sold, "product_id", "left")
            .select("product_id", coverage_expr().alias("coverage_days")))


def pending_production(products: DataFrame, production_orders: DataFrame) -> DataFrame:
    """Open production quantity per product; 0 without orders."""
    pending = production_orders.groupBy("product_id").agg(F.sum("quantity").alias("q"))
    return (products.select(F.col("id").alias("product_id"))
            .join(pending, "product_id", "left")
            .select("product_id", F.coalesce("q", F.lit(0)).cast("bigint").alias("pending_quantity")))


def days_since_last_order(customers: DataFrame, orders: DataFrame,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Calendar days from each customer's latest dated order to ``as_of``'s date."""
    last = orders.groupBy("customer_id").agg(F.max("order_date").alias("last_date"))
    return (customers.select(F.col("id").alias("customer_id"))
            .join(last, "customer_id", "left")
            .select("customer_id",
                    F.datediff(F.lit(as_of.date()), F.col("last_date")).alias("days_since")))


# DuckDB statements of the metrics over the raw tables, used to test them.
LINES_SQL = ("SELECT DISTINCT id, product_id, order_id, quantity, unit_price, discount "
             "FROM order_details")
LINE_TOTAL_SQL = ("CAST(l.quantity AS DOUBLE) * l.unit_price * "
                  "(1.0 - CAST(l.discount AS DOUBLE) / 100.0)")
PARTS_COST_SQL = """
  SELECT pe.product_id, SUM(CAST(pe.quantity AS DOUBLE) * pr.unit_price) AS parts_cost
  FROM product_elements pe JOIN parts pr ON pr.id = pe.parts_id GROUP BY pe.product_id
"""
PRODUCTION_COST_SQL = f"""
SELECT p.id AS product_id, p.labor_price + COALESCE(c.parts_cost, 0.0) AS production_cost
FROM products p LEFT JOIN ({PARTS_COST_SQL}) c ON c.product_id = p.id
"""
CURRENT_PRICE_SQL = f"""
SELECT p.id AS product_id,
       (p.labor_price + COALESCE(c.parts_cost, 0.0)) * COALESCE(p.margin, 1.0) AS current_price
FROM products p LEFT JOIN ({PARTS_COST_SQL}) c ON c.product_id = p.id
"""
ORDER_VALUES_SQL = f"""
  SELECT l.order_id, SUM({LINE_TOTAL_SQL}) AS value FROM ({LINES_SQL}) l GROUP BY l.order_id
"""
ORDER_VALUE_SQL = f"""
SELECT o.id AS order_id, COALESCE(v.value, 0.0) AS order_value
FROM shop_orders o LEFT JOIN ({ORDER_VALUES_SQL}) v ON v.order_id = o.id
"""
CUSTOMER_TOTAL_SPENT_SQL = f"""
SELECT c.id AS customer_id, COALESCE(s.spent, 0.0) AS total_spent
FROM customers c LEFT JOIN (
  SELECT o.customer_id, SUM(v.value) AS spent
  FROM shop_orders o JOIN ({ORDER_VALUES_SQL}) v ON v.order_id = o.id GROUP BY o.customer_id
) s ON s.customer_id = c.id
"""
DAILY_PRODUCTION_LOAD_SQL = """
SELECT co.order_date,
       CAST(COALESCE(SUM(CAST(co.quantity AS BIGINT) * p.production_time_hours), 0) AS BIGINT) AS load_hours
FROM production_orders co LEFT JOIN products p ON p.id = co.product_id
GROUP BY co.order_date
"""
AVERAGE_RATING_SQL = """
SELECT p.id AS product_id,
       COALESCE(CAST(CAST((200 * r.total + r.n) // (2 * r.n) AS DECIMAL(5,0)) / 100 AS DECIMAL(3,2)),
                CAST(0 AS DECIMAL(3,2))) AS average_rating
FROM products p LEFT JOIN (
  SELECT product_id, CAST(SUM(rating) AS BIGINT) AS total, COUNT(*) AS n
  FROM reviews WHERE rating BETWEEN 1 AND 5 GROUP BY product_id
) r ON r.product_id = p.id
"""
ORDER_SHIPPABLE_SQL = """
SELECT o.id AS order_id, NOT COALESCE(s.short, FALSE) AS shippable
FROM shop_orders o LEFT JOIN (
  SELECT l.order_id, bool_or(l.quantity > p.current_stock) AS short
  FROM order_details l JOIN products p ON p.id = l.product_id GROUP BY l.order_id
) s ON s.order_id = o.id
"""
STOCK_COVERAGE_DAYS_SQL = f"""
SELECT p.id AS product_id,
       CASE WHEN COALESCE(s.sold, 0) = 0 THEN 9999
            ELSE CAST((CAST(p.current_stock AS BIGINT) * 1000000) // ((s.sold * 1000000) // 30) AS INTEGER)
       END AS coverage_days
FROM products p LEFT JOIN (
  SELECT l.product_id, CAST(SUM(l.quantity) AS BIGINT) AS sold
  FROM ({LINES_SQL}) l JOIN shop_orders o ON o.id = l.order_id
  WHERE CAST(o.order_date AS TIMESTAMP) >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 30 DAY
  GROUP BY l.product_id
) s ON s.product_id = p.id
"""
PENDING_PRODUCTION_SQL = """
SELECT p.id AS product_id, CAST(COALESCE(SUM(co.quantity), 0) AS BIGINT) AS pending_quantity
FROM products p LEFT JOIN production_orders co ON co.product_id = p.id GROUP BY p.id
"""
DAYS_SINCE_LAST_ORDER_SQL = """
SELECT c.id AS customer_id,
       CAST(DATE '2026-01-01' - MAX(o.order_date) AS INTEGER) AS days_since
FROM customers c LEFT JOIN shop_orders o ON o.customer_id = c.id GROUP BY c.id
"""
