"""Sales reports: units and discounted revenue by calendar period and product name.

The four period reports share one plan. Lines are joined to their order for
the date, reduced to (period, product id) totals with a map-side partial
aggregate, and only then joined to products for the name, so the product join
sees one row per product and period instead of one per line. Products sharing
a name share a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.functions.expressions import line_total, us_week

PERIODS = {
    "week": ("sales_week", lambda d: us_week(d)),
    "month": ("sales_month", lambda d: F.month(d)),
    "quarter": ("sales_quarter", lambda d: F.quarter(d)),
    "year": (None, None),
}


def dated_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct order lines with their order's date; lines of missing orders drop out."""
    o = orders.select(F.col("id").alias("order_id"), "order_date")
    return lines.join(o, "order_id", "inner")


def sales_by_period(orders: DataFrame, lines: DataFrame, products: DataFrame,
                    grain: str) -> DataFrame:
    """Units and revenue per (year, period, product name).

    ``lines`` must hold one row per line id. Revenue skips lines with a NULL
    discount and is NULL for a group made only of such lines.
    """
    period_col, period_fn = PERIODS[grain]
    d = F.col("order_date")
    keys = [F.year(d).alias("sales_year")]
    if period_col:
        keys.append(period_fn(d).alias(period_col))
    key_names = ["sales_year"] + ([period_col] if period_col else [])
    by_product = (dated_lines(orders, lines)
                  .groupBy(*keys, "product_id")
                  .agg(F.sum("quantity").alias("quantity"),
                       F.sum(line_total()).alias("revenue")))
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return (by_product.join(names, "product_id", "inner")
            .groupBy(*key_names, "product_name")
            .agg(F.sum("quantity").cast("bigint").alias("total_quantity"),
                 F.sum("revenue").alias("total_revenue")))


def weekly_sales(orders, lines, products) -> DataFrame:
    return sales_by_period(orders, lines, products, "week")


def monthly_sales(orders, lines, products) -> DataFrame:
    return sales_by_period(orders, lines, products, "month")


def quarterly_sales(orders, lines, products) -> DataFrame:
    return sales_by_period(orders, lines, products, "quarter")


def yearly_sales(orders, lines, products) -> DataFrame:
    return sales_by_period(orders, lines, products, "year")


def top_products_monthly(monthly: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best-selling names by revenue per month; ties share a rank.

    The ranking window is partitioned by month, and a month holds at most one
    row per product name, so no partition grows with the number of lines.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("sales_year", "sales_month").orderBy(F.desc("total_revenue"))
    return (monthly.filter(F.col("sales_year").isNotNull() & F.col("sales_month").isNotNull()
                           & F.col("total_revenue").isNotNull())
            .withColumn("rank", F.rank().over(w).cast("int"))
            .filter(F.col("rank") <= top)
            .select("sales_year", "sales_month", "product_name", "total_revenue", "rank"))


# DuckDB statement of the week number used by the weekly reports (Sunday is 0 there).
DUCKDB_US_WEEK = ("CAST((dayofyear({d}) + dayofweek(date_trunc('year', {d})) - 1) // 7 + 1 AS INTEGER)")

# Distinct order lines joined to an existing order, as DuckDB SQL over the raw tables.
DISTINCT_LINES_SQL = """
  SELECT DISTINCT id, product_id, order_id, quantity, unit_price, discount FROM order_details
"""

_PERIOD_SQL = """
SELECT CAST(year(o.order_date) AS INTEGER) AS sales_year,{period_select}
       p.name AS product_name,
       CAST(SUM(l.quantity) AS BIGINT) AS total_quantity,
       SUM(CAST(l.quantity AS DOUBLE) * l.unit_price * (1.0 - CAST(l.discount AS DOUBLE) / 100.0)) AS total_revenue
FROM ({lines}) l
JOIN shop_orders o ON o.id = l.order_id
JOIN products p ON p.id = l.product_id
GROUP BY ALL
"""

WEEKLY_SALES_SQL = _PERIOD_SQL.format(
    lines=DISTINCT_LINES_SQL,
    period_select="\n       " + DUCKDB_US_WEEK.format(d="o.order_date") + " AS sales_week,")
MONTHLY_SALES_SQL = _PERIOD_SQL.format(
    lines=DISTINCT_LINES_SQL,
    period_select="\n       CAST(month(o.order_date) AS INTEGER) AS sales_month,")
QUARTERLY_SALES_SQL = _PERIOD_SQL.format(
    lines=DISTINCT_LINES_SQL,
    period_select="\n       CAST(quarter(o.order_date) AS INTEGER) AS sales_quarter,")
YEARLY_SALES_SQL = _PERIOD_SQL.format(lines=DISTINCT_LINES_SQL, period_select="")

TOP_PRODUCTS_MONTHLY_SQL = f"""
SELECT sales_year, sales_month, product_name, total_revenue, rnk AS rank FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY sales_year, sales_month ORDER BY total_revenue DESC) AS INTEGER) AS rnk
  FROM ({MONTHLY_SALES_SQL}) m
  WHERE sales_year IS NOT NULL AND sales_month IS NOT NULL AND total_revenue IS NOT NULL
) WHERE rnk <= 10
"""
