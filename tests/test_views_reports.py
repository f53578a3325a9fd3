import math

import pytest

from joinery.functions.metrics import ORDER_VALUE_SQL
from joinery.operators import reports as r
from joinery.operators import views as v
from joinery.plans import reports, views
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (views, "orders_summary", v.ORDERS_SUMMARY_SQL, ["line_id"]),
    (views, "customer_order_history", v.CUSTOMER_ORDER_HISTORY_SQL, ["line_id"]),
    (views, "purchase_history", v.PURCHASE_HISTORY_SQL, ["line_id"]),
    (views, "product_sales_volume", v.PRODUCT_SALES_VOLUME_SQL, ["product_id"]),
    (views, "product_cost_breakdown", v.PRODUCT_COST_BREAKDOWN_SQL, ["product_id"]),
    (views, "bill_of_materials", v.BILL_OF_MATERIALS_SQL, ["bom_id"]),
    (views, "production_plan", v.PRODUCTION_PLAN_SQL, ["production_order_id"]),
    (views, "product_reviews", v.PRODUCT_REVIEWS_SQL, ["review_id"]),
    (reports, "production_cost_by_category", r.PRODUCTION_COST_BY_CATEGORY_SQL,
     ["prod_year", "prod_month", "category_name"]),
    (reports, "projected_stock", r.PROJECTED_STOCK_SQL, ["product_name", "current_stock"]),
    (reports, "production_schedule", r.PRODUCTION_SCHEDULE_SQL, ["production_order_id"]),
    (reports, "capacity_overload_days", r.CAPACITY_OVERLOAD_DAYS_SQL, ["order_date"]),
    (reports, "unshippable_order_lines", r.UNSHIPPABLE_ORDER_LINES_SQL, ["line_id"]),
    (reports, "weekly_category_sales", r.WEEKLY_CATEGORY_SALES_SQL,
     ["category_name", "sales_year", "sales_week"]),
    (reports, "category_sales_margin", r.CATEGORY_SALES_MARGIN_SQL,
     ["category_name", "sales_year", "sales_month"]),
    (reports, "customer_summary", r.CUSTOMER_SUMMARY_SQL, ["customer_id"]),
    (reports, "product_scorecard", r.PRODUCT_SCORECARD_SQL, ["product_id"]),
    (reports, "quote_availability", r.QUOTE_AVAILABILITY_SQL, ["seq"]),
    (reports, "parts_requirements", r.PARTS_REQUIREMENTS_SQL, ["parts_id", "order_date"]),
    (reports, "inventory_value", r.INVENTORY_VALUE_SQL, ["category_name"]),
]


@pytest.mark.parametrize("module,name,sql,key", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, root, module, name, sql, key):
    assert assert_same_rows(getattr(module, name)(spark, root), root, sql, key) > 0


@pytest.mark.parametrize("name,column", [("purchase_history", "order_date"),
                                         ("production_schedule", "order_date")])
def test_sorted_outputs(spark, root, name, column):
    mod = views if hasattr(views, name) else reports
    dates = [row[0] for row in getattr(mod, name)(spark, root).select(column).collect()]
    dated = [d for d in dates if d is not None]
    ascending = name == "production_schedule"
    assert dated == sorted(dated, reverse=not ascending)
    if not ascending:
        assert all(d is None for d in dates[len(dated):])


def test_production_cost_by_category_newest_first(spark, root):
    keys = [(r.prod_year, r.prod_month) for r in reports.production_cost_by_category(spark, root).collect()]
    assert keys == sorted(keys, reverse=True)


def test_revenue_reconciliation_laws(spark, root):
    got = {r.source: r.total_revenue for r in reports.revenue_reconciliation(spark, root).collect()}
    assert len(got) == 6
    base = got["weekly_sales"]
    for src in ("monthly_sales", "quarterly_sales", "yearly_sales"):
        assert got[src] == pytest.approx(base, rel=1e-9)
    _, rows = duckdb_rows(root, f"SELECT SUM(order_value) FROM ({ORDER_VALUE_SQL})")
    assert got["order_value"] == pytest.approx(rows[0][0], rel=1e-9)


def test_approx_quantiles_within_rank_bounds(spark, root):
    got = reports.approx_order_value_quantiles(spark, root).collect()
    _, rows = duckdb_rows(root, f"""
        SELECT CAST(year(o.order_date) AS INTEGER), CAST(month(o.order_date) AS INTEGER), v.order_value
        FROM shop_orders o JOIN ({ORDER_VALUE_SQL}) v ON v.order_id = o.id WHERE o.order_date IS NOT NULL""")
    by_month = {}
    for y, mth, val in rows:
        by_month.setdefault((y, mth), []).append(val)
    assert len(got) == len(by_month)
    for g in got:
        vals = sorted(by_month[(g.order_year, g.order_month)])
        n = len(vals)
        assert g.order_count == n
        for q, est in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if math.isclose(x, est, rel_tol=1e-9, abs_tol=1e-6)]
            assert ranks and any(abs(rk - target) <= 0.01 * n + 1e-9 for rk in ranks), (g, q)


def test_approx_distinct_buyers_within_bounds(spark, root):
    got = {r.product_id: r.buyers for r in reports.approx_distinct_buyers(spark, root).collect()}
    _, rows = duckdb_rows(root, r.APPROX_DISTINCT_BUYERS_SQL)
    exact = dict(rows)
    assert set(got) == set(exact)
    for k, n in exact.items():
        tol = 1 if n < 20 else 0.05 * n
        assert abs(got[k] - n) <= tol, (k, got[k], n)


def test_weekly_category_revenue_counts_order_per_line(spark):
    import datetime as dt
    orders = spark.createDataFrame([(1, 1, dt.date(2025, 3, 3))], "id bigint, customer_id bigint, order_date date")
    lines = spark.createDataFrame(
        [(1, 10, 1, 2, 5.0, 0), (2, 11, 1, 1, 10.0, 50), (3, 12, 1, 1, 3.0, None)],
        "id bigint, product_id bigint, order_id bigint, quantity int, unit_price double, discount int")
    products = spark.createDataFrame([(10, 1), (11, 1), (12, 2)], "id bigint, category_id bigint")
    cats = spark.createDataFrame([(1, "Chairs"), (2, "Tables")], "id bigint, category_name string")
    rows = {x.category_name: (x.quantity_sold, x.revenue, x.line_revenue)
            for x in r.weekly_category_sales(orders, lines, products, cats).collect()}
    assert rows == {"Chairs": (3, 30.0, 15.0), "Tables": (1, 15.0, None)}


def test_sql_surface(spark, small_root):
    from joinery.plans.sql import register_views
    names = register_views(spark, small_root)
    assert "shop_monthly_sales" in names and "shop_products" in names
    n = spark.sql("""SELECT COUNT(*) FROM shop_product_scorecard s
                     JOIN shop_products p ON p.id = s.product_id""").first()[0]
    assert n == spark.table("shop_products").count()
