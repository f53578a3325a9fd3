"""Planning and delivery jobs against one-at-a-time versions and SQL, on random and stored tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from joinery.model import SCHEMAS, Snapshot
from joinery.operators import changes as ch
from joinery.operators.baskets import PRODUCTS_BOUGHT_TOGETHER_SQL, products_bought_together
from joinery.operators.ranges import number_rows, running_total
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_rows


def _queue(rows):
    free, out = 0, {}
    for i, day, hours in sorted(rows, key=lambda r: (r[1], r[0])):
        start = max(free, day * 160)
        free = start + hours
        out[i] = (hours, start // 160 - day, (start + max(hours - 1, 0)) // 160 - day)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("block", [2, 500])
def test_pairs_match_sql(spark, scale, block):
    root = data_dir(scale)
    got = products_bought_together(Snapshot(spark, root).raw("order_details"), block=block)
    assert assert_same_rows(got, root, PRODUCTS_BOUGHT_TOGETHER_SQL, ["product_a", "product_b"]) > 0


def test_numbers_and_totals_in_ranges(spark):
    rows = spark.range(0, 999).select((F.col("id") * 7919 % 1000003).alias("seq"), (F.col("id") % 3).alias("g"), (F.col("id") % 5).alias("v"))
    numbered = number_rows(rows, ["seq"], "n", 10)
    got = running_total(numbered, "g", "n", "v", "before", turns=50).orderBy("seq").collect()
    assert [r.n for r in got] == list(range(10, 1009))
    so_far = {}
    for r in got:
        assert r.before == so_far.get(r.g, 0)
        so_far[r.g] = r.before + r.v


# What is left after every order with a line of a non-positive quantity is cancelled.
CANCELLED = "SELECT id FROM shop_orders WHERE id IN (SELECT order_id FROM order_details WHERE quantity <= 0)"
LEFT = {
    "shop_orders": f"SELECT id FROM shop_orders WHERE id NOT IN ({CANCELLED})",
    "order_details": f"SELECT DISTINCT id FROM order_details WHERE order_id NOT IN ({CANCELLED})",
    "products": f"""SELECT id, (current_stock + COALESCE((SELECT SUM(quantity) FROM (SELECT DISTINCT * FROM order_details) l
                    WHERE l.product_id = p.id AND order_id IN ({CANCELLED})), 0))::INT AS current_stock FROM products p""",
}


def assert_left(spark, root, out, tables):
    for name, sql in tables.items():
        columns, _ = duckdb_rows(root, sql)
        assert_same_rows(spark.read.parquet(f"{out}/{name}.parquet").select(*columns), root, sql, ["id"])


def test_checked_changes_keep_the_delivery_keys(spark, small_root):
    """Made-up shipments and payments against the stored ones."""
    s, now = Snapshot(spark, small_root), dt.datetime(2026, 1, 1)
    old = s.shipments.orderBy("id").first()
    free = s.payments.join(s.shipments, s.payments["id"] == s.shipments["payment_id"], "left_anti").select("id").orderBy("id").limit(2).collect()
    orders = s.shop_orders.join(s.shipments, s.shop_orders["id"] == s.shipments["order_id"], "left_anti").select("id").orderBy("id").limit(3).collect()
    rows = [(10**9 + i, *r, 1) for i, r in enumerate([
        (old.order_id, old.address_id, 1), (orders[0].id, -5, free[0].id), (orders[1].id, old.address_id, old.payment_id),
        (orders[2].id, old.address_id, free[1].id)])]
    _, refused = ch.insert_rows(s, "shipments", spark.createDataFrame(rows, SCHEMAS["shipments"]), now, "quarantine")
    assert {r.id - 10**9: r.rule for r in refused.collect()} == {0: "unique", 1: "foreign_key", 2: "unique"}
    other = s.shipments.filter(F.col("order_id") != old.order_id).first()
    moved = spark.createDataFrame([(other.id, old.order_id)], "id long, order_id long")
    assert [r.rule for r in ch.update_rows(s, "shipments", moved, "quarantine")[1].collect()] == ["unique"]
    taken = s.payments.filter("transaction_id is not null").first().transaction_id
    payments = spark.createDataFrame([(10**9, taken.upper() + " "), (10**9 + 1, "x" * 256)], "id long, transaction_id string")
    _, refused = ch.insert_rows(s, "payments", payments, now, "quarantine")
    assert {r.id - 10**9: r.rule for r in refused.collect()} == {0: "unique", 1: "string_length"}
