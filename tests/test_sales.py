import datetime as dt

import pytest
from pyspark.sql import functions as F

from joinery.functions.expressions import us_week
from joinery.operators import sales as ops
from joinery.plans import sales
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("name,sql,key", [
    ("weekly_sales", ops.WEEKLY_SALES_SQL, ["sales_year", "sales_week", "product_name"]),
    ("monthly_sales", ops.MONTHLY_SALES_SQL, ["sales_year", "sales_month", "product_name"]),
    ("quarterly_sales", ops.QUARTERLY_SALES_SQL, ["sales_year", "sales_quarter", "product_name"]),
    ("yearly_sales", ops.YEARLY_SALES_SQL, ["sales_year", "product_name"]),
    ("top_products_monthly", ops.TOP_PRODUCTS_MONTHLY_SQL,
     ["sales_year", "sales_month", "product_name"]),
])
def test_period_reports_match_sql(spark, root, name, sql, key):
    assert assert_same_rows(getattr(sales, name)(spark, root), root, sql, key) > 0


def test_us_week_edges(spark):
    dates = [dt.date(2025, 1, 4), dt.date(2025, 1, 5), dt.date(2024, 12, 31),
             dt.date(2000, 12, 31), dt.date(2025, 10, 26), dt.date(2025, 1, 1)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    got = [r[0] for r in df.select(us_week("d")).collect()]
    assert got == [1, 2, 53, 54, 44, 1]


def test_us_week_matches_day_count(spark):
    df = spark.range(0, 366 * 12).select(F.date_add(F.lit(dt.date(2019, 1, 1)), F.col("id").cast("int")).alias("d"))
    rows = df.select("d", us_week("d").alias("w")).collect()
    for r in rows:
        d = r["d"]
        sundays = sum(1 for k in range(1, (d - dt.date(d.year, 1, 1)).days + 1)
                      if (dt.date(d.year, 1, 1) + dt.timedelta(days=k)).weekday() == 6)
        assert r["w"] == 1 + sundays, d


def test_null_discount_and_null_date(spark):
    orders = spark.createDataFrame([(1, 1, dt.date(2025, 3, 2)), (2, 1, None)],
                                   "id bigint, customer_id bigint, order_date date")
    lines = spark.createDataFrame(
        [(10, 5, 1, 2, 10.0, None), (11, 5, 1, 1, 10.0, 100), (12, 6, 2, 3, 4.0, 50),
         (13, 6, 9, 3, 4.0, 0)],
        "id bigint, product_id bigint, order_id bigint, quantity int, unit_price double, discount int")
    products = spark.createDataFrame([(5, "Desk"), (6, "Desk ")], "id bigint, name string")
    rows = {(r.sales_year, r.sales_month, r.product_name): (r.total_quantity, r.total_revenue)
            for r in ops.monthly_sales(orders, lines, products).collect()}
    assert rows == {(2025, 3, "Desk"): (3, 0.0), (None, None, "Desk "): (3, 6.0)}


def test_totals_agree_across_grains(spark, root):
    totals = [getattr(sales, n)(spark, root).agg(F.sum("total_revenue"), F.sum("total_quantity")).first()
              for n in ("weekly_sales", "monthly_sales", "quarterly_sales", "yearly_sales")]
    assert all(abs(t[0] - totals[0][0]) < 1e-6 * abs(totals[0][0]) and t[1] == totals[0][1] for t in totals)
