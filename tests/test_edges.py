"""Small hand-made cases at the boundaries of the shop's rules."""

import datetime as dt
import re

from pyspark.sql import functions as F

from joinery.functions import metrics as m
from joinery.model import SCHEMAS, Snapshot
from joinery.operators import baskets
from joinery.operators import changes as ch
from joinery.operators import reports as r
from joinery.operators import views as v


def _catalogue(spark, margin=2.0, part_price=3.0):
    products = spark.createDataFrame([(1, "Desk", 10.0, 5, 2, 1, margin), (2, "Lamp", 4.0, 0, 1, 1, None)],
                                     SCHEMAS["products"])
    elements = spark.createDataFrame([(1, 7, 1, 2), (2, 7, 1, 2), (3, 99, 1, 5)],
                                     SCHEMAS["product_elements"])
    parts = spark.createDataFrame([(7, 1, "Leg", part_price)], SCHEMAS["parts"])
    return products, elements, parts


def test_cost_counts_repeated_pairs_and_skips_unknown_parts(spark):
    products, elements, parts = _catalogue(spark)
    cost = {x.product_id: x.production_cost for x in m.production_cost(products, elements, parts).collect()}
    assert cost == {1: 10.0 + 2 * 3.0 + 2 * 3.0, 2: 4.0}
    breakdown = [x.product_id for x in v.product_cost_breakdown(products, elements, parts).collect()]
    assert breakdown == [1]


def test_quote_uses_fixed_markup_not_margin(spark):
    products, elements, parts = _catalogue(spark, margin=2.0)
    requests = spark.createDataFrame([(1, 1, 7), (2, 1, None), (3, 5, 1)],
                                     "seq bigint, product_id bigint, quantity int")
    got = {x.seq: x for x in r.quote_availability(requests, products, elements, parts).collect()}
    assert set(got) == {1, 2}
    assert abs(got[1].customer_price - 22.0 * 1.4) < 1e-9
    assert (got[1].status, got[1].wait_hours) == ("needs_production", 4)
    assert (got[2].status, got[2].wait_hours) == ("needs_production", None)


def test_frozen_price_ignores_later_cost_changes(spark):
    products, elements, parts = _catalogue(spark, margin=None)
    lines = spark.createDataFrame([(1, 1, 1, 1, 0.0, 0), (2, 1, 1, 1, 9.5, 0), (3, 42, 1, 1, 0.0, 0)],
                                  SCHEMAS["order_details"])
    frozen = ch.freeze_line_prices(lines, products, elements, parts)
    assert {x.id: x.unit_price for x in frozen.collect()} == {1: 22.0, 2: 9.5, 3: 0.0}
    _, _, dearer = _catalogue(spark, margin=None, part_price=30.0)
    again = ch.freeze_line_prices(frozen, products, elements, dearer)
    assert {x.id: x.unit_price for x in again.collect()} == {1: 22.0, 2: 9.5, 3: 0.0}


def test_days_since_future_order_is_negative(spark):
    customers = spark.createDataFrame([(1, "a", "b", "e"), (2, "c", "d", "f"), (3, "g", "h", "i")],
                                      SCHEMAS["customers"])
    orders = spark.createDataFrame([(1, 1, dt.date(2026, 1, 11)), (2, 1, dt.date(2025, 1, 1)),
                                    (3, 3, None)], SCHEMAS["shop_orders"])
    got = {x.customer_id: x.days_since for x in
           m.days_since_last_order(customers, orders, dt.datetime(2026, 1, 1, 15)).collect()}
    assert got == {1: -10, 2: None, 3: None}


def test_schedule_runs_through_nights(spark):
    products = spark.createDataFrame([(1, "Desk", 1.0, 0, 22, 1, 1.4)], SCHEMAS["products"])
    orders = spark.createDataFrame([(1, 1, 15, dt.date(2025, 8, 1)), (2, 1, 0, dt.date(2025, 8, 1))],
                                   SCHEMAS["production_orders"])
    rows = r.production_schedule(orders, products).collect()
    assert len(rows) == 1 and rows[0].total_hours == 330
    assert rows[0].estimated_finish == dt.datetime(2025, 8, 14, 18, 0)


def test_lines_of_one_product_are_priced_by_several_tasks(spark, small_root):
    s = Snapshot(spark, small_root)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        priced = ch.freeze_line_prices(s.order_details.filter("product_id = 7"), s.products, s.product_elements, s.parts)
        assert priced.select(F.spark_partition_id().alias("task")).distinct().count() > 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_lines_are_checked_in_one_reading(spark, small_root, capsys):
    s = Snapshot(spark, small_root)
    plan = _plan(ch.check_order_lines(s.order_lines(), s.shop_orders, s.products), capsys)
    assert plan.count("order_details.parquet") == 1


def test_recommendations_hold_no_hash_table_of_order_lines(spark, small_root, capsys, monkeypatch):
    plans = []
    monkeypatch.setattr(baskets, "checkpoint", lambda df: plans.append(_plan(df, capsys)) or df.localCheckpoint())
    s = Snapshot(spark, small_root)
    baskets.recommend_products(s.customers, s.products, s.shop_orders, s.raw("order_details"), dt.date(2025, 10, 1))
    assert "Aggregate" in plans[0] and not re.search(r"Aggregate\(keys=\[[^\]]*order_id", plans[0])
