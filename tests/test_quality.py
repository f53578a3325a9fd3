import pytest

from joinery.model import Snapshot
from joinery.operators import quality as q
from joinery.plans import quality
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    ("check_primary_keys", q.CHECK_PRIMARY_KEYS_SQL, ["table_name", "id"]),
    ("check_unique", q.CHECK_UNIQUE_SQL, ["table_name", "rule", "id"]),
    ("check_not_null", q.CHECK_NOT_NULL_SQL, ["table_name", "column_name", "id"]),
    ("check_foreign_keys", q.CHECK_FOREIGN_KEYS_SQL, ["table_name", "column_name", "id"]),
    ("check_rating_range", q.CHECK_RATING_RANGE_SQL, ["id"]),
    ("check_string_lengths", q.CHECK_STRING_LENGTHS_SQL, ["table_name", "column_name", "id"]),
    ("data_quality_report", q.DATA_QUALITY_REPORT_SQL, ["table_name", "rule"]),
    ("validate_order_lines", q.VALIDATE_ORDER_LINES_SQL, ["id"]),
    ("guard_negative_stock", q.GUARD_NEGATIVE_STOCK_SQL, ["change_id"]),
    ("guard_labor_price_change", q.GUARD_LABOR_PRICE_CHANGE_SQL, ["change_id"]),
    ("validate_order_requests", q.VALIDATE_ORDER_REQUESTS_SQL, ["seq"]),
    ("delete_categories", q.DELETE_CATEGORIES_SQL, ["category_id"]),
    ("dedupe_order_lines", q.DEDUPE_ORDER_LINES_SQL, ["id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_check_matches_sql(spark, name, sql, key, scale):
    root = data_dir(scale)
    assert_same_rows(getattr(quality, name)(spark, root), root, sql, key)


def test_order_line_rule_bounds(spark):
    lines = spark.createDataFrame(
        [(1, 0, 1), (2, 100, 1), (3, None, 1), (4, -1, 1), (5, 101, 0), (6, 5, 0), (7, 5, -2)],
        "id bigint, discount int, quantity int")
    got = {r.id: r.rule for r in q.validate_order_lines(lines).collect()}
    assert got == {4: "discount", 5: "discount", 6: "quantity", 7: "quantity"}


def test_labor_price_bounds(spark):
    products = spark.createDataFrame([(1, 100.0), (2, 0.0)], "id bigint, labor_price double")
    changes = spark.createDataFrame(
        [(1, 1, 200.0), (2, 1, 10.0), (3, 1, 200.01), (4, 1, 9.99), (5, 2, 1.0), (6, 2, 0.0),
         (7, 3, 999.0), (8, 1, None)],
        "change_id bigint, product_id bigint, labor_price double")
    got = sorted(r.change_id for r in q.guard_labor_price_change(changes, products).collect())
    assert got == [3, 4, 5]


def test_negative_stock_guard(spark):
    changes = spark.createDataFrame([(1, 1, 0), (2, 1, -1), (3, 2, None)],
                                    "change_id bigint, product_id bigint, current_stock int")
    assert [r.change_id for r in q.guard_negative_stock(changes).collect()] == [2]


def test_delete_categories_all_or_nothing(spark):
    cats = spark.createDataFrame([(1, "Chairs"), (2, "Beds")], "id bigint, category_name string")
    products = spark.createDataFrame([(10, 1)], "id bigint, category_id bigint")
    blockers, remaining = q.delete_categories(cats, products)
    assert [r.category_id for r in blockers.collect()] == [1]
    assert remaining.count() == 2
    unused = spark.createDataFrame([(2,)], "id bigint")
    blockers, remaining = q.delete_categories(cats, products, unused)
    assert blockers.count() == 0 and [r.id for r in remaining.collect()] == [1]


def test_unique_text_keys_ignore_case_and_trailing_blanks(spark):
    customers = spark.createDataFrame(
        [(1, "a", "b", "Ann@x.pl"), (2, "a", "b", "ann@x.pl  "), (3, "a", "b", " ann@x.pl"),
         (4, "a", "b", "bo@x.pl")],
        "id bigint, first_name string, last_name string, email string")
    s = Snapshot(spark, None, {"customers": customers})
    got = sorted(r.id for r in q.unique_key_violations(s, "customers", "email", ["email"], True).collect())
    assert got == [1, 2]


def _tables_of_keys(df):
    """Hash tables that the plan builds from single rows, before anything has been left out."""
    return df._jdf.queryExecution().executedPlan().toString().count("HashAggregate")


def test_order_lines_are_sorted_not_hashed(spark, root):
    s = Snapshot(spark, root)
    assert _tables_of_keys(s.order_lines()) == _tables_of_keys(s.order_details) == 0


def test_unique_keys_are_sorted_not_hashed(spark, root):
    assert _tables_of_keys(q.check_unique(Snapshot(spark, root))) == 0


def test_copies_of_an_id_are_counted(spark):
    rows = spark.createDataFrame([(i,) for i in (1, 2, 2, 3, 3, 3)], "id long")
    found = q.check_primary_keys(Snapshot(spark, tables={"parts": rows}), ["parts"])
    assert sorted(map(tuple, found.collect())) == [("parts", 2, 2), ("parts", 3, 3)]
    assert "row_number" in found._jdf.queryExecution().executedPlan().toString()
