"""Management reports: production, stock, category sales and customer summaries.

Detail rows are reduced by a partial aggregate before any join to a
dimension, so joins to products and categories see per-product totals
rather than single lines. ``lines`` arguments must hold one row per line id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinery.functions import metrics as m
from joinery.functions.expressions import full_name, line_total, us_week
from joinery.model import DAILY_CAPACITY_HOURS, DEFAULT_AS_OF, QUOTE_MARKUP


def production_cost_by_category(production_orders, products, categories, elements, parts) -> DataFrame:
    """Quantity in production and its current cost per year, month and category, newest first."""
    cost = m.production_cost(products, elements, parts).select("product_id", "production_cost")
    by_product = (production_orders
                  .groupBy(F.year("order_date").alias("prod_year"),
                           F.month("order_date").alias("prod_month"), "product_id")
                  .agg(F.sum("quantity").alias("q")))
    p = products.select(F.col("id").alias("product_id"), "category_id")
    cat = categories.select(F.col("id").alias("category_id"), "category_name")
    return (by_product.join(p, "product_id", "inner")
            .join(cat, "category_id", "inner")
            .join(cost, "product_id", "inner")
            .groupBy("prod_year", "prod_month", "category_name")
            .agg(F.sum("q").cast("bigint").alias("produced_quantity"),
                 F.sum(F.col("q").cast("double") * F.col("production_cost"))
                 .alias("total_production_cost"))
            .orderBy(F.desc("prod_year"), F.desc("prod_month")))


def projected_stock(products: DataFrame, production_orders: DataFrame) -> DataFrame:
    """Stock plus quantity in production per distinct (name, stock) pair.

    Products sharing a name and a stock level form one row and their stock is
    counted once, as the shop's own report does; pending_production gives
    the per-product figure.
    """
    pending = m.pending_production(products, production_orders)
    return (products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                            "current_stock")
            .join(pending, "product_id", "inner")
            .groupBy("product_name", "current_stock")
            .agg(F.sum("pending_quantity").cast("bigint").alias("in_production"))
            .select("product_name", "current_stock", "in_production",
                    (F.col("current_stock").cast("bigint") + F.col("in_production"))
                    .alias("projected_stock")))


def production_schedule(production_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Hours and estimated finish of each open order, started at midnight, oldest first.

    Orders do not queue behind each other and work runs through nights and
    weekends.
    """
    p = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                        F.col("production_time_hours").alias("unit_hours"))
    return (production_orders.filter(F.col("quantity") > 0)
            .withColumnRenamed("id", "production_order_id")
            .join(p, "product_id", "inner")
            .withColumn("total_hours", m.hours_expr("quantity", "unit_hours"))
            .select("production_order_id", "order_date", "product_name", "quantity", "unit_hours",
                    "total_hours",
                    F.timestamp_add("HOUR", F.col("total_hours"),
                                    F.col("order_date").cast("timestamp_ntz"))
                    .alias("estimated_finish"))
            .orderBy("order_date", "production_order_id"))


def capacity_overload_days(production_orders: DataFrame, products: DataFrame,
                           capacity: int = DAILY_CAPACITY_HOURS) -> DataFrame:
    """Production dates booked beyond the daily shop capacity."""
    hours = products.select(F.col("id").alias("product_id"), "production_time_hours")
    load = (production_orders.join(hours, "product_id", "inner")
            .groupBy("order_date").agg(F.sum(m.hours_expr()).cast("bigint").alias("load_hours")))
    return (load.filter(F.col("load_hours") > capacity)
            .select("order_date", "load_hours",
                    (F.col("load_hours") - F.lit(capacity)).alias("excess_hours")))


def unshippable_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of existing orders asking for more than the product's current stock."""
    stock = products.select(F.col("id").alias("product_id"), "current_stock")
    o = orders.select(F.col("id").alias("order_id"))
    return (lines.join(stock, "product_id", "inner")
            .filter(F.col("quantity") > F.col("current_stock"))
            .join(o, "order_id", "left_semi")
            .select(F.col("id").alias("line_id"), "order_id", "product_id", "quantity",
                    "current_stock",
                    (F.col("quantity").cast("bigint") - F.col("current_stock")).alias("shortfall")))


def weekly_category_sales(orders, lines, products, categories) -> DataFrame:
    """Units and revenue per category, year and Sunday-based week.

    ``revenue`` adds the whole order's value once per line, as the shop's
    report does, so an order with n lines in a group counts n times;
    ``line_revenue`` is the per-line figure. The order value is a window
    over each order's lines, which shares the order-id partitioning with
    the join to orders.
    """
    per_order = Window.partitionBy("order_id")
    valued = (lines.select("order_id", "product_id", "quantity", line_total().alias("total"))
              .withColumn("order_value", F.coalesce(F.sum("total").over(per_order), F.lit(0.0))))
    o = orders.select(F.col("id").alias("order_id"), "order_date")
    p = products.select(F.col("id").alias("product_id"), "category_id")
    cat = categories.select(F.col("id").alias("category_id"), "category_name")
    d = F.col("order_date")
    by_product = (valued.join(o, "order_id", "inner")
                  .groupBy(F.year(d).alias("sales_year"), us_week(d).alias("sales_week"), "product_id")
                  .agg(F.sum("quantity").alias("q"), F.sum("order_value").alias("rev"),
                       F.sum("total").alias("line_rev")))
    return (by_product.join(p, "product_id", "inner").join(cat, "category_id", "inner")
            .groupBy("category_name", "sales_year", "sales_week")
            .agg(F.sum("q").cast("bigint").alias("quantity_sold"), F.sum("rev").alias("revenue"),
                 F.sum("line_rev").alias("line_revenue")))


def category_sales_margin(orders, lines, products, categories, elements, parts) -> DataFrame:
    """Revenue, current production cost of the units sold and gross margin per category and month."""
    o = orders.select(F.col("id").alias("order_id"), "order_date")
    d = F.col("order_date")
    by_product = (lines.join(o, "order_id", "inner")
                  .groupBy(F.year(d).alias("sales_year"), F.month(d).alias("sales_month"), "product_id")
                  .agg(F.sum(line_total()).alias("rev"), F.sum("quantity").alias("q")))
    cost = m.production_cost(products, elements, parts).select("product_id", "production_cost")
    p = products.select(F.col("id").alias("product_id"), "category_id")
    cat = categories.select(F.col("id").alias("category_id"), "category_name")
    return (by_product.join(p, "product_id", "inner").join(cat, "category_id", "inner")
            .join(cost, "product_id", "inner")
            .groupBy("category_name", "sales_year", "sales_month")
            .agg(F.coalesce(F.sum("rev"), F.lit(0.0)).alias("revenue"),
                 F.sum(F.col("q").cast("double") * F.col("production_cost")).alias("cost"))
            .withColumn("gross_margin", F.col("revenue") - F.col("cost")))


def customer_summary(customers, orders, lines, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: name, order count, lifetime spend and days since the latest order."""
    values = lines.groupBy("order_id").agg(F.sum(line_total()).alias("value"))
    per_customer = (orders.select(F.col("id").alias("order_id"), "customer_id", "order_date")
                    .join(values, "order_id", "left")
                    .groupBy("customer_id")
                    .agg(F.count("*").alias("order_count"), F.sum("value").alias("spent"),
                         F.max("order_date").alias("last_date")))
    return (customers.select(F.col("id").alias("customer_id"), full_name().alias("customer_name"))
            .join(per_customer, "customer_id", "left")
            .select("customer_id", "customer_name",
                    F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
                    F.coalesce("spent", F.lit(0.0)).alias("total_spent"),
                    F.datediff(F.lit(as_of.date()), F.col("last_date")).alias("days_since")))


def product_scorecard(products, elements, parts, lines, orders, reviews, production_orders,
                      as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per product: cost, price, units sold, rating, units in production and days of cover.

    One pass over the lines gives both units sold (any order) and the recent
    sales behind the cover, using a left join to the orders for the date.
    """
    start = m.recent_sales_start(as_of)
    o = orders.select(F.col("id").alias("order_id"), "order_date")
    sales = (lines.select("order_id", "product_id", "quantity")
             .join(o, "order_id", "left")
             .groupBy("product_id")
             .agg(F.sum("quantity").alias("units"),
                  F.sum(F.when(F.col("order_date") >= F.lit(start), F.col("quantity"))).alias("sold")))
    cost = m.production_cost(products, elements, parts)
    rating = m.average_rating(products, reviews)
    pending = m.pending_production(products, production_orders)
    stock = products.select(F.col("id").alias("product_id"), "current_stock")
    return (stock.join(cost, "product_id", "inner")
            .join(sales, "product_id", "left")
            .join(rating, "product_id", "inner")
            .join(pending, "product_id", "inner")
            .select("product_id", "production_cost", m.price_expr().alias("current_price"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units_sold"),
                    "average_rating", "pending_quantity",
                    m.coverage_expr().alias("coverage_days")))


def revenue_reconciliation(totals: dict[str, DataFrame]) -> DataFrame:
    """One row per source with the sum of its revenue column, NULL counting as 0.

    ``totals`` maps a source name to a one-column DataFrame of revenue values.
    """
    parts = [df.agg(F.coalesce(F.sum(df.columns[0]), F.lit(0.0)).alias("total_revenue"))
             .select(F.lit(name).alias("source"), "total_revenue")
             for name, df in totals.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_order_value_quantiles(orders: DataFrame, lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month.

    ``percentile_approx`` keeps a bounded sketch per month and merges the
    partial sketches, so no month is gathered into one task.
    """
    values = m.order_value(orders, lines)
    dated = (orders.filter(F.col("order_date").isNotNull())
             .select(F.col("id").alias("order_id"), "order_date")
             .join(values, "order_id", "inner"))
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy)
    return (dated.groupBy(F.year("order_date").alias("order_year"),
                          F.month("order_date").alias("order_month"))
            .agg(F.count("*").alias("order_count"), q.alias("q"))
            .select("order_year", "order_month", "order_count",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_distinct_buyers(lines: DataFrame, orders: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate number of distinct customers who ordered each product.

    A HyperLogLog sketch per product merges map-side and grows only with its
    buyers, so neither a hot product nor many small ones cost much. Repeated lines
    cannot change a distinct count, so they need no de-duplication.
    """
    o = orders.select(F.col("id").alias("order_id"), "customer_id")
    return (lines.select("order_id", "product_id").join(o, "order_id", "inner")
            .groupBy("product_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision)).alias("buyers")))


def supplier_spend(production_orders: DataFrame, elements: DataFrame, parts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Units and value of the parts that open production consumes, per supplier and month."""
    made = (production_orders.groupBy("product_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.sum("quantity").alias("made")))
    used = (made.join(elements.select("product_id", "parts_id", "quantity"), "product_id")
            .join(parts.select(F.col("id").alias("parts_id"), "supplier_id", "unit_price"), "parts_id")
            .withColumn("units", F.col("made") * F.col("quantity")))
    spent = used.groupBy("supplier_id", "year", "month").agg(
        F.sum("units").cast("bigint").alias("parts_quantity"), F.sum(F.col("units") * F.col("unit_price")).alias("spend"))
    names = suppliers.select(F.col("id").alias("supplier_id"), "supplier_name")
    return spent.join(names, "supplier_id", "left").select("supplier_id", "year", "month", "supplier_name", "parts_quantity", "spend")


SUPPLIER_SPEND_SQL = """
SELECT pa.supplier_id, year(o.order_date) AS year, month(o.order_date) AS month, any_value(s.supplier_name) AS supplier_name,
       CAST(SUM(o.quantity * e.quantity) AS BIGINT) AS parts_quantity, SUM(o.quantity * e.quantity * pa.unit_price) AS spend
FROM production_orders o JOIN product_elements e ON e.product_id = o.product_id JOIN parts pa ON pa.id = e.parts_id
LEFT JOIN suppliers s ON s.id = pa.supplier_id
GROUP BY 1, 2, 3
"""


def customer_reorder_gaps(orders: DataFrame) -> DataFrame:
    """Days between consecutive orders of each customer, as a distribution per month of the later order.

    Orders are counted per customer and day first, so a customer's history is
    never longer than the calendar; further orders of one day are gaps of 0.
    """
    days = orders.filter("order_date is not null").groupBy("customer_id", "order_date").agg(F.count("*").alias("n"))
    before = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    gap = F.date_diff("order_date", "before")
    found = F.array(F.struct(gap.alias("days"), F.when(gap.isNotNull(), 1).otherwise(0).cast("bigint").alias("n")),
                    F.struct(F.lit(0).alias("days"), (F.col("n") - 1).alias("n")))
    month = ["year", "month"]
    counted = (days.withColumn("before", before)
               .select(F.year("order_date").alias("year"), F.month("order_date").alias("month"), F.inline(found))
               .filter("n > 0").groupBy(*month, "days").agg(F.sum("n").alias("n")))
    so_far = F.sum("n").over(Window.partitionBy(*month).orderBy("days"))
    counted = counted.withColumn("so_far", so_far).withColumn("total", F.sum("n").over(Window.partitionBy(*month)))

    def reached(percent: int, name: str) -> Column:
        return F.min(F.when(F.col("so_far") * 100 >= F.col("total") * percent, F.col("days"))).alias(name)

    return counted.groupBy(*month).agg(
        F.sum("n").alias("gaps"), (F.sum(F.col("n") * F.col("days")) / F.sum("n")).alias("mean_days"),
        F.min("days").alias("min_days"), reached(25, "p25_days"), reached(50, "median_days"), reached(75, "p75_days"),
        reached(90, "p90_days"), F.max("days").alias("max_days"))


CUSTOMER_REORDER_GAPS_SQL = """
WITH g AS (SELECT order_date, date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS d
           FROM shop_orders WHERE order_date IS NOT NULL)
SELECT year(order_date) AS year, month(order_date) AS month, COUNT(*) AS gaps, AVG(d) AS mean_days, MIN(d) AS min_days,
       quantile_disc(d, 0.25) AS p25_days, quantile_disc(d, 0.5) AS median_days, quantile_disc(d, 0.75) AS p75_days,
       quantile_disc(d, 0.9) AS p90_days, MAX(d) AS max_days
FROM g WHERE d IS NOT NULL GROUP BY 1, 2
"""


def quote_availability(requests: DataFrame, products: DataFrame, elements: DataFrame,
                       parts: DataFrame, markup: float = QUOTE_MARKUP) -> DataFrame:
    """Quote each request: cost, price at a fixed markup, stock status and wait hours.

    Stock is not consumed between requests; the markup ignores the product's
    own margin, as the shop's quote does.
    """
    cost = m.production_cost(products, elements, parts).select("product_id", "production_cost")
    p = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                        "current_stock", "production_time_hours")
    covered = F.col("current_stock") >= F.col("quantity")
    return (requests.select("seq", "product_id", "quantity")
            .join(p, "product_id", "inner")
            .join(cost, "product_id", "inner")
            .select("seq", "product_name", "production_cost",
                    (F.col("production_cost") * F.lit(markup)).alias("customer_price"),
                    F.when(covered, F.lit("in_stock")).otherwise(F.lit("needs_production"))
                    .alias("status"),
                    F.when(covered, F.lit(0).cast("bigint")).otherwise(
                        (F.col("quantity").cast("bigint") - F.col("current_stock"))
                        * F.col("production_time_hours").cast("bigint")).alias("wait_hours")))


# DuckDB statements of the reports over the raw tables, used to test them.
_LINES = ("(SELECT DISTINCT id, product_id, order_id, quantity, unit_price, discount "
          "FROM order_details)")
_TOTAL = "CAST(l.quantity AS DOUBLE) * l.unit_price * (1.0 - CAST(l.discount AS DOUBLE) / 100.0)"
_COST = """(
  SELECT p.id AS product_id, p.labor_price + COALESCE(c.parts_cost, 0.0) AS production_cost
  FROM products p LEFT JOIN (
    SELECT pe.product_id, SUM(CAST(pe.quantity AS DOUBLE) * pr.unit_price) AS parts_cost
    FROM product_elements pe JOIN parts pr ON pr.id = pe.parts_id GROUP BY pe.product_id
  ) c ON c.product_id = p.id)"""
_WEEK = "CAST((dayofyear(o.order_date) + dayofweek(date_trunc('year', o.order_date)) - 1) // 7 + 1 AS INTEGER)"

PRODUCTION_COST_BY_CATEGORY_SQL = f"""
SELECT CAST(year(co.order_date) AS INTEGER) AS prod_year, CAST(month(co.order_date) AS INTEGER) AS prod_month,
       cat.category_name, CAST(SUM(co.quantity) AS BIGINT) AS produced_quantity,
       SUM(CAST(co.quantity AS DOUBLE) * k.production_cost) AS total_production_cost
FROM production_orders co JOIN products p ON p.id = co.product_id
JOIN categories cat ON cat.id = p.category_id JOIN {_COST} k ON k.product_id = p.id
GROUP BY ALL ORDER BY prod_year DESC, prod_month DESC
"""
PROJECTED_STOCK_SQL = """
SELECT p.name AS product_name, p.current_stock,
       CAST(COALESCE(SUM(co.quantity), 0) AS BIGINT) AS in_production,
       CAST(p.current_stock + COALESCE(SUM(co.quantity), 0) AS BIGINT) AS projected_stock
FROM products p LEFT JOIN production_orders co ON co.product_id = p.id
GROUP BY p.name, p.current_stock
"""
PRODUCTION_SCHEDULE_SQL = """
SELECT co.id AS production_order_id, co.order_date, p.name AS product_name, co.quantity,
       p.production_time_hours AS unit_hours,
       CAST(co.quantity AS BIGINT) * p.production_time_hours AS total_hours,
       CAST(co.order_date AS TIMESTAMP) + to_hours(CAST(co.quantity AS BIGINT) * p.production_time_hours)
         AS estimated_finish
FROM production_orders co JOIN products p ON p.id = co.product_id
WHERE co.quantity > 0 ORDER BY co.order_date
"""
CAPACITY_OVERLOAD_DAYS_SQL = """
SELECT order_date, load_hours, load_hours - 160 AS excess_hours FROM (
  SELECT co.order_date, CAST(SUM(CAST(co.quantity AS BIGINT) * p.production_time_hours) AS BIGINT) AS load_hours
  FROM production_orders co JOIN products p ON p.id = co.product_id GROUP BY co.order_date
) WHERE load_hours > 160
"""
UNSHIPPABLE_ORDER_LINES_SQL = f"""
SELECT l.id AS line_id, l.order_id, l.product_id, l.quantity, p.current_stock,
       CAST(l.quantity AS BIGINT) - p.current_stock AS shortfall
FROM {_LINES} l JOIN products p ON p.id = l.product_id
WHERE l.quantity > p.current_stock AND l.order_id IN (SELECT id FROM shop_orders)
"""
WEEKLY_CATEGORY_SALES_SQL = f"""
WITH v AS (SELECT l.order_id, SUM({_TOTAL}) AS value FROM {_LINES} l GROUP BY l.order_id)
SELECT cat.category_name, CAST(year(o.order_date) AS INTEGER) AS sales_year, {_WEEK} AS sales_week,
       CAST(SUM(l.quantity) AS BIGINT) AS quantity_sold, SUM(COALESCE(v.value, 0.0)) AS revenue,
       SUM({_TOTAL}) AS line_revenue
FROM {_LINES} l JOIN shop_orders o ON o.id = l.order_id JOIN products p ON p.id = l.product_id
JOIN categories cat ON cat.id = p.category_id JOIN v ON v.order_id = l.order_id
GROUP BY ALL
"""
CATEGORY_SALES_MARGIN_SQL = f"""
SELECT cat.category_name, CAST(year(o.order_date) AS INTEGER) AS sales_year,
       CAST(month(o.order_date) AS INTEGER) AS sales_month,
       COALESCE(SUM({_TOTAL}), 0.0) AS revenue,
       SUM(CAST(l.quantity AS DOUBLE) * k.production_cost) AS cost,
       COALESCE(SUM({_TOTAL}), 0.0) - SUM(CAST(l.quantity AS DOUBLE) * k.production_cost) AS gross_margin
FROM {_LINES} l JOIN shop_orders o ON o.id = l.order_id JOIN products p ON p.id = l.product_id
JOIN categories cat ON cat.id = p.category_id JOIN {_COST} k ON k.product_id = p.id
GROUP BY ALL
"""
CUSTOMER_SUMMARY_SQL = f"""
WITH v AS (SELECT l.order_id, SUM({_TOTAL}) AS value FROM {_LINES} l GROUP BY l.order_id)
SELECT c.id AS customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       COUNT(o.id) AS order_count, COALESCE(SUM(v.value), 0.0) AS total_spent,
       CAST(DATE '2026-01-01' - MAX(o.order_date) AS INTEGER) AS days_since
FROM customers c LEFT JOIN shop_orders o ON o.customer_id = c.id LEFT JOIN v ON v.order_id = o.id
GROUP BY c.id, c.first_name, c.last_name
"""
PRODUCT_SCORECARD_SQL = f"""
WITH s AS (
  SELECT l.product_id, CAST(SUM(l.quantity) AS BIGINT) AS units,
         CAST(SUM(CASE WHEN o.order_date >= DATE '2025-12-02' THEN l.quantity END) AS BIGINT) AS sold
  FROM {_LINES} l LEFT JOIN shop_orders o ON o.id = l.order_id GROUP BY l.product_id),
r AS (SELECT product_id, CAST(SUM(rating) AS BIGINT) AS total, COUNT(*) AS n
      FROM reviews WHERE rating BETWEEN 1 AND 5 GROUP BY product_id),
q AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS pending FROM production_orders GROUP BY product_id)
SELECT p.id AS product_id, k.production_cost, k.production_cost * COALESCE(p.margin, 1.0) AS current_price,
       COALESCE(s.units, 0) AS units_sold,
       COALESCE(CAST(CAST((200 * r.total + r.n) // (2 * r.n) AS DECIMAL(5,0)) / 100 AS DECIMAL(3,2)),
                CAST(0 AS DECIMAL(3,2))) AS average_rating,
       COALESCE(q.pending, 0) AS pending_quantity,
       CASE WHEN COALESCE(s.sold, 0) = 0 THEN 9999
            ELSE CAST((CAST(p.current_stock AS BIGINT) * 1000000) // ((s.sold * 1000000) // 30) AS INTEGER)
       END AS coverage_days
FROM products p JOIN {_COST} k ON k.product_id = p.id LEFT JOIN s ON s.product_id = p.id
LEFT JOIN r ON r.product_id = p.id LEFT JOIN q ON q.product_id = p.id
"""
APPROX_DISTINCT_BUYERS_SQL = """
SELECT l.product_id, COUNT(DISTINCT o.customer_id) AS buyers
FROM order_details l JOIN shop_orders o ON o.id = l.order_id GROUP BY l.product_id
"""
QUOTE_AVAILABILITY_SQL = f"""
SELECT r.seq, p.name AS product_name, k.production_cost, k.production_cost * 1.4 AS customer_price,
       CASE WHEN p.current_stock >= r.quantity THEN 'in_stock' ELSE 'needs_production' END AS status,
       CASE WHEN p.current_stock >= r.quantity THEN CAST(0 AS BIGINT)
            ELSE (CAST(r.quantity AS BIGINT) - p.current_stock) * p.production_time_hours END AS wait_hours
FROM (SELECT DISTINCT seq, product_id, quantity FROM order_requests) r
JOIN products p ON p.id = r.product_id JOIN {_COST} k ON k.product_id = p.id
"""


def parts_requirements(production_orders: DataFrame, elements: DataFrame, parts: DataFrame) -> DataFrame:
    """Parts that open production orders need, per part and production date, at current prices.

    Production quantities are first summed per (product, date), so the
    bill-of-materials join sees one row per product and date however many
    orders a popular product has.
    """
    per_product = (production_orders.groupBy("product_id", "order_date")
                   .agg(F.sum("quantity").alias("q")))
    pr = parts.select(F.col("id").alias("parts_id"), "part_name", "unit_price")
    return (per_product.join(elements.select("product_id", "parts_id",
                                             F.col("quantity").alias("per_unit")), "product_id")
            .join(pr, "parts_id", "inner")
            .groupBy("parts_id", "part_name", "order_date")
            .agg(F.sum(F.col("q") * F.col("per_unit")).cast("bigint").alias("required_quantity"),
                 F.sum((F.col("q") * F.col("per_unit")).cast("double") * F.col("unit_price"))
                 .alias("required_cost")))


def inventory_value(products: DataFrame, categories: DataFrame, elements: DataFrame,
                    parts: DataFrame) -> DataFrame:
    """Units on hand per category, valued at current production cost and at current price.

    Negative stock counts as none on hand.
    """
    cost = m.production_cost(products, elements, parts)
    cat = categories.select(F.col("id").alias("category_id"), "category_name")
    on_hand = F.greatest(F.col("current_stock"), F.lit(0)).cast("bigint")
    return (products.select(F.col("id").alias("product_id"), "category_id", "current_stock")
            .join(cost, "product_id", "inner")
            .join(cat, "category_id", "inner")
            .groupBy("category_name")
            .agg(F.sum(on_hand).cast("bigint").alias("units_on_hand"),
                 F.sum(on_hand.cast("double") * F.col("production_cost")).alias("stock_cost"),
                 F.sum(on_hand.cast("double") * m.price_expr()).alias("stock_value")))


PARTS_REQUIREMENTS_SQL = """
SELECT pe.parts_id, pr.part_name, co.order_date,
       CAST(SUM(CAST(co.quantity AS BIGINT) * pe.quantity) AS BIGINT) AS required_quantity,
       SUM(CAST(co.quantity AS BIGINT) * pe.quantity * pr.unit_price) AS required_cost
FROM production_orders co JOIN product_elements pe ON pe.product_id = co.product_id
JOIN parts pr ON pr.id = pe.parts_id
GROUP BY pe.parts_id, pr.part_name, co.order_date
"""
INVENTORY_VALUE_SQL = f"""
SELECT cat.category_name, CAST(SUM(GREATEST(p.current_stock, 0)) AS BIGINT) AS units_on_hand,
       SUM(GREATEST(p.current_stock, 0) * k.production_cost) AS stock_cost,
       SUM(GREATEST(p.current_stock, 0) * k.production_cost * COALESCE(p.margin, 1.0)) AS stock_value
FROM products p JOIN {_COST} k ON k.product_id = p.id JOIN categories cat ON cat.id = p.category_id
GROUP BY cat.category_name
"""
