import datetime as dt

import pytest
from pyspark.sql import functions as F

from joinery.model import SCHEMAS, Snapshot
from joinery.operators import changes as ch
from joinery.operators import procedures as pr
from tests.oracle import assert_same_rows


def test_allocate_ids_across_buckets(spark):
    new = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("seq"))
    got = ch.allocate_ids(new, "seq", 100, "new_id", ranges=7).orderBy("seq").collect()
    assert [r.new_id for r in got] == list(range(101, 5101))


def test_allocate_ids_empty_base_starts_at_one(spark):
    new = spark.createDataFrame([(5,), (2,)], "seq bigint")
    empty = spark.createDataFrame([], SCHEMAS["shop_orders"])
    got = {r.seq: r.new_id for r in ch.allocate_ids(new, "seq", empty).collect()}
    assert got == {2: 1, 5: 2}


def _brute_merge(products, changes):
    state = {pid: [lp, st] for pid, lp, st in products}
    refused = {}
    for cid, pid, lp, st in sorted(set(changes)):
        if pid not in state:
            refused[cid] = "unknown_product"
        elif st is not None and st < 0:
            refused[cid] = "negative_stock"
        elif lp is not None and (lp > state[pid][0] * 2.0 or lp < state[pid][0] * 0.1):
            refused[cid] = "labor_price_jump"
        else:
            if lp is not None:
                state[pid][0] = lp
            if st is not None:
                state[pid][1] = st
    return state, refused


@pytest.mark.parametrize("ranges", [None, 5, 60])
def test_merge_product_updates_matches_one_at_a_time(spark, ranges):
    import random
    rng = random.Random(7)
    products = [(i, float(rng.choice([0, 10, 50, 100])), rng.randint(0, 20)) for i in range(1, 30)]
    changes = []
    for cid in range(1, 400):
        pid = rng.randint(1, 32)
        lp = rng.choice([None, None, 0.0, 5.0, 9.99, 10.0, 20.0, 100.0, 200.0, 200.01, 450.0])
        st = rng.choice([None, None, 0, 3, -1, 12])
        changes.append((cid, pid, lp, st))
    changes += changes[:15]  # delivered twice
    expected_state, expected_refused = _brute_merge(products, changes)
    pdf = spark.createDataFrame(
        [(i, "n", lp, st, 1, 1, 1.4) for i, lp, st in products], SCHEMAS["products"])
    cdf = spark.createDataFrame(
        [(c, p, lp, st, dt.datetime(2025, 1, 1)) for c, p, lp, st in changes],
        SCHEMAS["product_updates"]).dropDuplicates(["change_id"])
    out, refused = ch.merge_product_updates(pdf, cdf, ranges)
    got_state = {r.id: [r.labor_price, r.current_stock] for r in out.collect()}
    got_refused = {r.change_id: r.rule for r in refused.collect()}
    assert got_state == expected_state
    assert got_refused == expected_refused


def test_register_customers_first_valid_email_wins(spark):
    # Made-up people and addresses for the test.
    req = spark.createDataFrame(
        [(1, "Ann", None, "a@x.pl", "L1", "C", None, "PL"),
         (2, "Ann", "Nowak", "A@X.pl ", "L1", "C", None, "PL"),
         (3, "Bo", "Berg", "a@x.pl", "L2", "C", "00-1", "SE"),
         (4, "Cy", "Roy", "c@x.fr", "L3", "C", None, "FR")],
        "seq bigint, first_name string, last_name string, email string, address_line_1 string, "
        "city string, postal_code string, country string")
    empty_c = spark.createDataFrame([], SCHEMAS["customers"])
    empty_a = spark.createDataFrame([], SCHEMAS["addresses"])
    outcomes, customers, addresses = pr.register_customers(empty_c, empty_a, req)
    got = {r.seq: (r.status, r.reason, r.customer_id, r.address_id) for r in outcomes.collect()}
    assert got == {1: ("rejected", "missing_field", None, None),
                   2: ("registered", None, 1, 1),
                   3: ("rejected", "email_taken", None, None),
                   4: ("registered", None, 2, 2)}
    assert customers.count() == 2 and addresses.count() == 2


def test_add_products_skips_unknown_category(spark):
    cats = spark.createDataFrame([(1, "Chairs"), (2, "Beds")], SCHEMAS["categories"])
    products = spark.createDataFrame([], SCHEMAS["products"])
    req = spark.createDataFrame([(10, "A", "chairs  ", 5.0, 2), (11, "B", "Sofas", 1.0, 1),
                                 (12, "C", "BEDS", 2.0, 3)],
                                "seq bigint, name string, category_name string, labor_price double, "
                                "production_time_hours int")
    outcomes, new_products = pr.add_products(products, cats, req)
    got = {r.seq: (r.status, r.product_id, r.category_id) for r in outcomes.collect()}
    assert got == {10: ("added", 1, 1), 11: ("skipped", None, None), 12: ("added", 2, 2)}
    rows = {r.id: (r.current_stock, r.margin) for r in new_products.collect()}
    assert rows == {1: (0, 1.4), 2: (0, 1.4)}


def test_apply_defaults_fills_only_omitted_columns(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, None)],
                               "id bigint, product_id bigint, order_id bigint, quantity int, discount int")
    row = ch.apply_defaults("order_details", df, dt.datetime(2025, 1, 1)).first()
    assert row.unit_price == 0.0 and row.discount is None and row.quantity == 4


def test_cancel_twice_is_applied_once(spark):
    products = spark.createDataFrame([(1, "n", 1.0, 5, 1, 1, 1.4)], SCHEMAS["products"])
    orders = spark.createDataFrame([(7, 1, dt.date(2025, 1, 1))], SCHEMAS["shop_orders"])
    lines = spark.createDataFrame([(1, 1, 7, 2, 0.0, 0), (2, 1, 7, -1, 0.0, 0)], SCHEMAS["order_details"])
    req = spark.createDataFrame([(5, 7), (6, 7), (8, 99)], "seq bigint, order_id bigint")
    outcomes, p, o, l = pr.cancel_orders(products, orders, lines, req)
    assert {r.seq: r.status for r in outcomes.collect()} == {5: "cancelled", 6: "50001", 8: "50001"}
    assert p.first().current_stock == 6 and o.count() == 0 and l.count() == 0


def _shop(spark):
    from joinery.model import Snapshot
    return Snapshot(spark, None, {
        "categories": spark.createDataFrame([(1, "Chairs")], SCHEMAS["categories"]),
        "products": spark.createDataFrame([(1, "Stool", 100.0, 4, 2, 1, 1.5),
                                           (2, "Bench", 10.0, 0, 1, 1, None)], SCHEMAS["products"]),
        "product_elements": spark.createDataFrame([], SCHEMAS["product_elements"]),
        "parts": spark.createDataFrame([], SCHEMAS["parts"]),
        "customers": spark.createDataFrame([(1, "a", "b", "a@x.pl")], SCHEMAS["customers"]),
        "shop_orders": spark.createDataFrame([(1, 1, dt.date(2025, 1, 1))], SCHEMAS["shop_orders"]),
        "order_details": spark.createDataFrame([(1, 1, 1, 1, 5.0, 0)], SCHEMAS["order_details"]),
    })


def test_insert_rows_checks_defaults_and_prices(spark):
    s = _shop(spark)
    rows = spark.createDataFrame(
        [(2, 2, 1, 2, None), (3, 1, 9, 1, 0), (4, 1, 1, 1, 101), (1, 1, 1, 1, 0), (5, 1, 1, 0, 0),
         (6, 1, 1, 1, 0)],
        "id bigint, product_id bigint, order_id bigint, quantity int, discount int")
    table, rejected = ch.insert_rows(s, "order_details", rows, dt.datetime(2025, 2, 1), "quarantine")
    got = {r.id: r.rule for r in rejected.collect()}
    assert got == {3: "foreign_key", 4: "discount", 1: "primary_key", 5: "quantity", 6: "unique"}
    line = {r.id: r for r in table.collect()}[2]
    assert line.unit_price == 10.0 and line.discount is None
    with pytest.raises(ch.RuleViolation):
        ch.insert_rows(s, "order_details", rows, dt.datetime(2025, 2, 1), "fail")


def test_update_rows_guards_stock_and_labour(spark):
    s = _shop(spark)
    changes = spark.createDataFrame([(1, -1)], "id bigint, current_stock int")
    with pytest.raises(ch.RuleViolation):
        ch.update_rows(s, "products", changes, "fail")
    jump = spark.createDataFrame([(1, 200.01)], "id bigint, labor_price double")
    table, rejected = ch.update_rows(s, "products", jump, "quarantine")
    assert [r.rule for r in rejected.collect()] == ["labor_price_jump"]
    assert table.first().labor_price == 100.0
    ok = spark.createDataFrame([(1, 200.0, 0)], "id bigint, labor_price double, current_stock int")
    table, rejected = ch.update_rows(s, "products", ok, "fail")
    stool = table.filter("id = 1").first()
    assert (stool.labor_price, stool.current_stock) == (200.0, 0) and table.count() == 2


def test_supplier_spend_matches_sql(spark, root):
    from joinery.operators.reports import SUPPLIER_SPEND_SQL
    from joinery.plans.reports import supplier_spend
    assert_same_rows(supplier_spend(spark, root), root, SUPPLIER_SPEND_SQL, ["supplier_id", "year", "month"])


def test_update_refuses_a_taken_email(spark, small_root):
    s = Snapshot(spark, small_root)
    mail = s.customers.filter("id = 5").first().email
    _, rejected = ch.update_rows(s, "customers", spark.createDataFrame([(1, mail)], "id bigint, email string"), "quarantine")
    assert [(r.id, r.rule) for r in rejected.collect()] == [(1, "unique")]


def test_insert_sees_parents_added_before_and_returns_only_its_own_rows(spark, small_root):
    s = Snapshot(spark, small_root)
    new = spark.createDataFrame([(10**8, 1)], "id bigint, customer_id bigint")
    orders, _ = ch.insert_rows(s, "shop_orders", new, dt.datetime(2025, 1, 1))
    line = spark.createDataFrame([(10**9, 1, 10**8, 2)], "id bigint, product_id bigint, order_id bigint, quantity int")
    _, rejected = ch.insert_rows(s.with_tables(shop_orders=orders), "order_details", line, dt.datetime(2025, 1, 1), "quarantine")
    assert rejected.isEmpty()
    taken = spark.createDataFrame([(1, "Made-up category")], "id bigint, category_name string")
    _, rejected = ch.insert_rows(s, "categories", taken, dt.datetime(2025, 1, 1), "quarantine")
    assert [(r.id, r.category_name, r.rule) for r in rejected.collect()] == [(1, "Made-up category", "primary_key")]


def test_reorder_gaps_match_sql(spark, root):
    from joinery.operators.reports import CUSTOMER_REORDER_GAPS_SQL
    from joinery.plans.reports import customer_reorder_gaps
    assert_same_rows(customer_reorder_gaps(spark, root), root, CUSTOMER_REORDER_GAPS_SQL, ["year", "month"])
