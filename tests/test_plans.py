"""Physical plan checks: no cartesian products, no Python stages, no unpartitioned windows."""

import re

import pytest

from joinery.plans import metrics, quality, reports, sales, views

PURE = [
    (sales, ["weekly_sales", "monthly_sales", "quarterly_sales", "yearly_sales",
             "top_products_monthly"]),
    (metrics, ["production_cost", "current_price", "order_value", "customer_total_spent",
               "daily_production_load", "average_rating", "order_shippable",
               "stock_coverage_days", "pending_production", "days_since_last_order"]),
    (views, ["orders_summary", "customer_order_history", "purchase_history",
             "product_sales_volume", "product_cost_breakdown", "bill_of_materials",
             "production_plan", "product_reviews"]),
    (reports, ["production_cost_by_category", "projected_stock", "production_schedule",
               "capacity_overload_days", "unshippable_order_lines", "weekly_category_sales",
               "category_sales_margin", "customer_summary", "product_scorecard",
               "revenue_reconciliation", "approx_order_value_quantiles",
               "approx_distinct_buyers", "quote_availability", "parts_requirements",
               "inventory_value"]),
    (quality, ["check_primary_keys", "check_unique", "check_not_null", "check_foreign_keys",
               "check_rating_range", "check_string_lengths", "data_quality_report",
               "validate_order_lines", "guard_negative_stock", "guard_labor_price_change",
               "dedupe_order_lines"]),
]
CASES = [(m, n) for m, names in PURE for n in names]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_plan_shape(spark, root, module, name):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(getattr(module, name)(spark, root))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan and "InPandas" not in plan
    for spec in re.findall(r"windowspecdefinition\(([^,]*)", plan):
        unpartitioned = spec.startswith("specifiedwindowframe") or " ASC" in spec or " DESC" in spec
        assert not unpartitioned, f"window over the whole input: {spec}"


def test_scans_prune_columns(spark, root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(sales.monthly_sales(spark, root))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ReadSchema: struct<id:bigint,name:string>" in plan
    assert "ReadSchema: struct<id:bigint,order_date:date>" in plan
