"""History, erasure, recommendations and branch merging against plain versions and SQL."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from joinery.model import DELIVERY_FOREIGN_KEYS, FOREIGN_KEYS, SCHEMAS
from joinery.operators import baskets
from joinery.operators.branches import merge_branch as merge_rows
from joinery.operators.changes import GRANTS_SCHEMA, grant_usage, merge_product_updates
from joinery.operators.history import product_history
from joinery.plans import branches


@pytest.mark.parametrize("ranges", [1, 7])
def test_history_equals_replaying_the_changes(spark, ranges):
    """Made-up changes, most of them of product 1, with ties in time and late ones."""
    rng, start = random.Random(ranges), dt.datetime(2025, 1, 1)
    products = [(i, "n", 10.0, 5, 1, 1, 1.4) for i in range(1, 6)]
    log = [(n, rng.choice([1, 1, 1, 2, 3, 4, 99]), rng.choice([None, 10.0, 12.0, 50.0]), rng.choice([None, 5, 6, -1]),
            start + dt.timedelta(hours=rng.randint(0, 60))) for n in range(1, 201)]
    shop, changes = spark.createDataFrame(products, SCHEMAS["products"]), spark.createDataFrame(log, SCHEMAS["product_updates"])
    refused = {r.change_id for r in merge_product_updates(shop, changes)[1].collect()}
    assert 0 < len(refused) < len(log)
    expected = []
    for product, _, price, stock, *_ in products:
        periods = [(None, price, stock)]
        mine = sorted((c for c in log if c[1] == product and c[0] not in refused), key=lambda c: (c[4], c[0]))
        for moment in sorted({c[4] for c in mine}):
            for c in mine:
                if c[4] == moment:
                    price, stock = c[2] if c[2] is not None else price, c[3] if c[3] is not None else stock
            if (price, stock) != periods[-1][1:]:
                periods.append((moment, price, stock))
        ends = [p[0] for p in periods[1:]] + [None]
        expected += [(product, p[0], end, *p[1:]) for p, end in zip(periods, ends)]
    got = [tuple(r) for r in product_history(shop, changes, ranges).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_a_customer_who_ordered_nearly_everything(spark):
    """Made-up orders: customer 1 has all products but 13 and 20, customer 2 none, and best sellers come first."""
    day = dt.date(2025, 1, 1)
    orders = spark.createDataFrame([(1, 1, day), (2, 3, day), (3, 2, None)], SCHEMAS["shop_orders"])
    lines = [(i, i, 1, 1, 1.0, 0) for i in range(1, 21) if i not in (13, 20)] + [(50, 20, 2, 1, 1.0, 0), (51, 1, 3, 1, 1.0, 0)]
    products = spark.createDataFrame([(i, "n", 1.0, 1, 1, 1, 1.4) for i in range(1, 21)], SCHEMAS["products"])
    customers = spark.createDataFrame([(i, "a", "b", "c") for i in (1, 2, 3)], SCHEMAS["customers"])
    found = baskets.recommend_products(customers, products, orders, spark.createDataFrame(lines, SCHEMAS["order_details"]), dt.date(2025, 2, 1), 3)
    got = {}
    for r in found.orderBy("customer_id", "rank").collect():
        got.setdefault(r.customer_id, []).append(r.product_id)
    assert got == {1: [20, 13], 2: [1, 2, 3], 3: [1, 2, 3]}


def test_branch_rows_join_the_shop(spark, small_root, tmp_path):
    out = str(tmp_path / "out")
    result = branches.merge_branch(spark, small_root, out=out).collect()
    assert len({r.line_id for r in result}) == len(result) == spark.read.parquet(f"{out}/branch/load_result.parquet").filter("status = 'loaded'").count()
    new_ids = {r.line_id: (r.status, r.new_id) for r in result}
    tables = {}
    for name in set(SCHEMAS) - {"shippers", "order_requests", "product_updates"}:
        merged, own = spark.read.parquet(f"{out}/{name}.parquet"), spark.read.parquet(f"{small_root}/{name}.parquet")
        columns = own.columns
        assert merged.select(columns).exceptAll(own).count() == merged.count() - own.count()
        tables[name] = merged.select(columns).exceptAll(own).toPandas(), own.toPandas()
        loaded = spark.read.parquet(f"{out}/branch/checked/{name}.parquet").filter("status = 'loaded'").orderBy("line_id").collect()
        added = [new_ids[r.line_id][1] for r in loaded if new_ids[r.line_id][0] == "added"]
        assert sorted(tables[name][0]["id"]) == added == list(range(added[0], added[0] + len(added)))
    for child, column, parent in FOREIGN_KEYS + DELIVERY_FOREIGN_KEYS:
        if parent != "shippers":
            new, own = tables[parent]
            assert set(tables[child][0][column]) <= set(new["id"]) | set(own["id"])
            assert new["id"].min() > max(own["id"].max(), tables[child][1][column].max())
    assert tables["shipments"][0]["shipper_name"].notna().all()
    for name, column in (("categories", "category_name"), ("customers", "email"), ("payments", "transaction_id")):
        new, own = ({str(x).rstrip(" ").lower() for x in t[column]} for t in tables[name])
        assert not new & own and len(new) == len(tables[name][0])


def test_known_branch_rows_are_recognised(spark):
    """Made-up rows: the branch knows one category, one customer and one payment of the shop by other ids."""
    def tables(**rows):
        return {name: spark.createDataFrame([r + (None,) * (len(SCHEMAS[name]) - len(r)) for r in found], SCHEMAS[name]) for name, found in rows.items()}

    shop = tables(categories=[(3, "Chairs"), (2, "chairs ")], products=[(5, "n", 1.0, 1, 1, 8)], customers=[(7, "a", "b", "A@x.pl ")],
                  addresses=[(4, 7)], shop_orders=[(1, 7)], payments=[(9, "T1"), (10, "t2")], shipments=[(6, 1, 4, 9, 30)])
    branch = tables(categories=[(1, "CHAIRS"), (2, "Beds")], products=[(1, "n", 1.0, 1, 1, 1), (2, "n", 1.0, 1, 1, 2)],
                    customers=[(1, "a", "b", "a@X.pl"), (2, "a", "b", "b@x.pl")], addresses=[(1, 2)], shop_orders=[(1, 1), (2, 2), (3, 2)],
                    payments=[(1, "t1"), (2, "T2 "), (3, "t3")], shippers=[(1, "Made-up Freight")],
                    shipments=[(1, 1, 1, 1, 1), (2, 2, 1, 2, 1), (3, 3, 1, 3, 1)])
    order = ["categories", "shippers", "products", "customers", "addresses", "shop_orders", "payments", "shipments"]
    numbered = {name: branch[name].withColumn("line_id", F.lit(100 * n) + F.col("id")) for n, name in enumerate(order)}
    outcomes, added = merge_rows(shop, numbered)
    got = {(order[r.line_id // 100], r.line_id % 100): (r.status, r.new_id) for r in outcomes.collect()}
    assert got == {
        ("categories", 1): ("matched", 2), ("categories", 2): ("added", 9), ("shippers", 1): ("added", 31),
        ("products", 1): ("added", 6), ("products", 2): ("added", 7), ("customers", 1): ("matched", 7), ("customers", 2): ("added", 8),
        ("addresses", 1): ("added", 5), ("shop_orders", 1): ("added", 2), ("shop_orders", 2): ("added", 3), ("shop_orders", 3): ("added", 4),
        ("payments", 1): ("matched", 9), ("payments", 2): ("matched", 10), ("payments", 3): ("added", 11),
        ("shipments", 1): ("refused", None), ("shipments", 2): ("added", 7), ("shipments", 3): ("added", 8)}
    assert {(r.id, r.category_id) for r in added["products"].collect()} == {(6, 2), (7, 9)}
    assert {tuple(r) for r in added["shipments"].collect()} == {(7, 3, 5, 10, 31), (8, 4, 5, 11, 31)}


def test_usage_of_granted_rights(spark):
    """A made-up log: a right for one column doesn't cover the whole object."""
    grants = spark.createDataFrame([("a", "SELECT", "*", "*", "GRANT"), ("a", "UPDATE", "products", "stock", "GRANT"),
                                    ("a", "UPDATE", "parts", "*", "DENY"), ("b", "SELECT", "parts", "*", "GRANT")], GRANTS_SCHEMA)
    day = dt.datetime(2025, 1, 1)
    log = spark.createDataFrame([("a", "select", "parts", None, day), ("a", "SELECT", "orders", None, None), ("a", "UPDATE", "products", None, day),
                                 ("a", "UPDATE", "products", "stock", None)], "role string, action string, object string, column string, acted_at timestamp_ntz")
    got = {(r.role, r.action): (r.uses, r.last_used) for r in grant_usage(log, grants).collect()}
    assert got == {("a", "SELECT"): (2, day), ("a", "UPDATE"): (1, None), ("b", "SELECT"): (0, None)}
