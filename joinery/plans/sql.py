"""The SQL surface: shop tables, metrics and reports as temporary views.

``register_views`` names every table and every pure report or metric job
(one that only reads) as a temporary view, so analysts can query and join
them with ``spark.sql``. Views are lazy: a query reads only what it uses.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from joinery.model import SCHEMAS, SHOP_TABLES, Snapshot
from joinery.plans import metrics, reports, sales, views

VIEW_JOBS = {
    **{n: getattr(sales, n) for n in ("weekly_sales", "monthly_sales", "quarterly_sales",
                                      "yearly_sales", "top_products_monthly")},
    **{n: getattr(metrics, n) for n in ("production_cost", "current_price", "order_value",
                                        "customer_total_spent", "daily_production_load",
                                        "average_rating", "order_shippable",
                                        "stock_coverage_days", "pending_production",
                                        "days_since_last_order")},
    **{n: getattr(views, n) for n in ("orders_summary", "customer_order_history",
                                      "purchase_history", "product_sales_volume",
                                      "product_cost_breakdown", "bill_of_materials",
                                      "production_plan", "product_reviews")},
    **{n: getattr(reports, n) for n in ("production_cost_by_category", "projected_stock",
                                        "production_schedule", "capacity_overload_days",
                                        "unshippable_order_lines", "weekly_category_sales",
                                        "category_sales_margin", "customer_summary",
                                        "product_scorecard", "parts_requirements",
                                        "inventory_value")},
}


def register_views(spark: SparkSession, root: str, prefix: str = "shop_") -> list[str]:
    """Register the tables and the read-only jobs over ``root`` as temp views; return the names."""
    s = Snapshot(spark, root)
    names = []
    for table in SHOP_TABLES + ["order_requests", "product_updates"]:
        if table in SCHEMAS:
            s.table(table).createOrReplaceTempView(prefix + table)
            names.append(prefix + table)
    for name, job in VIEW_JOBS.items():
        job(spark, root).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
