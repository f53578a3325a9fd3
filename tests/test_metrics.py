import datetime as dt

import pytest

from joinery.functions import metrics as m
from joinery.plans import metrics
from tests.oracle import assert_same_rows

CASES = [
    ("production_cost", m.PRODUCTION_COST_SQL, ["product_id"]),
    ("current_price", m.CURRENT_PRICE_SQL, ["product_id"]),
    ("order_value", m.ORDER_VALUE_SQL, ["order_id"]),
    ("customer_total_spent", m.CUSTOMER_TOTAL_SPENT_SQL, ["customer_id"]),
    ("daily_production_load", m.DAILY_PRODUCTION_LOAD_SQL, ["order_date"]),
    ("average_rating", m.AVERAGE_RATING_SQL, ["product_id"]),
    ("order_shippable", m.ORDER_SHIPPABLE_SQL, ["order_id"]),
    ("stock_coverage_days", m.STOCK_COVERAGE_DAYS_SQL, ["product_id"]),
    ("pending_production", m.PENDING_PRODUCTION_SQL, ["product_id"]),
    ("days_since_last_order", m.DAYS_SINCE_LAST_ORDER_SQL, ["customer_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES)
def test_metric_matches_sql(spark, root, name, sql, key):
    assert assert_same_rows(getattr(metrics, name)(spark, root), root, sql, key) > 0


def test_average_rating_rounds_half_up(spark):
    products = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    reviews = spark.createDataFrame(
        [(1, 1), (1, 2), (1, 2), (2, 9), (3, 1), (3, 2)],
        "product_id bigint, rating int")
    got = {r.product_id: str(r.average_rating) for r in m.average_rating(products, reviews).collect()}
    assert got == {1: "1.67", 2: "0.00", 3: "1.50"}


def test_coverage_edges(spark):
    products = spark.createDataFrame([(1, 2), (2, 5), (3, 7)], "id bigint, current_stock int")
    orders = spark.createDataFrame(
        [(10, 1, dt.date(2025, 12, 20)), (11, 1, dt.date(2025, 12, 2)), (12, 1, dt.date(2025, 12, 1))],
        "id bigint, customer_id bigint, order_date date")
    lines = spark.createDataFrame(
        [(100, 1, 10, 2), (101, 2, 11, 5), (102, 3, 12, 4)],
        "id bigint, product_id bigint, order_id bigint, quantity int")
    at_midnight = {r.product_id: r.coverage_days for r in
                   m.stock_coverage_days(products, lines, orders, dt.datetime(2026, 1, 1)).collect()}
    assert at_midnight == {1: 30, 2: 30, 3: 9999}
    at_noon = {r.product_id: r.coverage_days for r in
               m.stock_coverage_days(products, lines, orders, dt.datetime(2026, 1, 1, 12)).collect()}
    assert at_noon == {1: 30, 2: 9999, 3: 9999}


def test_shippable_edges(spark):
    orders = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    products = spark.createDataFrame([(5, 3)], "id bigint, current_stock int")
    lines = spark.createDataFrame([(1, 5, 3), (2, 5, 4), (2, 9, 1)],
                                  "order_id bigint, product_id bigint, quantity int")
    got = {r.order_id: r.shippable for r in m.order_shippable(orders, lines, products).collect()}
    assert got == {1: True, 2: False, 3: True}
