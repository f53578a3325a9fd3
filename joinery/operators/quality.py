"""Data-quality checks driven by the constraint registry in ``joinery.model``.

Each check returns the violating rows, never a boolean, so a failing run can
be quarantined row by row. Checks over several tables build one small plan
per table and union them; none gathers a whole group into one task: groups
are found with aggregates and their members listed with a semi-join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joinery.functions.expressions import text_key
from joinery.model import (DISCOUNT_RANGE, FOREIGN_KEYS, RATING_RANGE, REPEATED_KEYS,
                           SHOP_TABLES, STRING_LIMITS, UNIQUE_KEYS, Snapshot, mandatory_columns)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def nth_of_key(keys: DataFrame) -> DataFrame:
    """Rows of ``keys`` with ``nth``, counting equal rows from 1. Sorted, as a hash table of mostly different keys fills memory."""
    return keys.repartition(*keys.columns).withColumn(
        "nth", F.row_number().over(Window.partitionBy(*keys.columns).orderBy(*keys.columns)).cast("long"))


def check_primary_keys(s: Snapshot, tables=SHOP_TABLES) -> DataFrame:
    """Ids held by more than one row of a table, exact copies included."""
    return _union([nth_of_key(s.raw(t).select("id")).filter("nth > 1")
                   .groupBy("id").agg(F.max("nth").alias("copies"))
                   .select(F.lit(t).alias("table_name"), "id", "copies") for t in tables])


def unique_key_violations(s: Snapshot, table: str, rule: str, cols: list[str],
                          text: bool) -> DataFrame:
    """Ids of rows whose key value is shared with a row of another id."""
    rows = s.table(table)
    keys = [text_key(c).alias(f"k{i}") if text else F.col(c).alias(f"k{i}")
            for i, c in enumerate(cols)]
    keyed = rows.select("id", *keys)
    knames = [f"k{i}" for i in range(len(cols))]
    shared = nth_of_key(keyed.select(*knames).dropna()).filter("nth = 2").select(*knames)
    return (keyed.join(shared, knames, "left_semi")
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "id"))


def check_unique(s: Snapshot) -> DataFrame:
    """Rows breaking the unique keys: category name, email, product-part, order-product."""
    return _union([unique_key_violations(s, t, rule, cols, text)
                   for t, rule, cols, text in UNIQUE_KEYS])


def null_violations(df: DataFrame, table: str) -> DataFrame:
    """(table, column, id) for each mandatory column holding NULL, in one pass."""
    cols = [c for c in mandatory_columns(table) if c != "id"]
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    out = (df.select("id", F.explode(F.array_compact(flags)).alias("column_name"))
           .select(F.lit(table).alias("table_name"), "column_name", "id"))
    return out.dropDuplicates(["column_name", "id"]) if table in REPEATED_KEYS else out


def check_not_null(s: Snapshot, tables=SHOP_TABLES) -> DataFrame:
    """NULLs in columns the schema declares mandatory; repeated rows listed once."""
    return _union([null_violations(s.raw(t), t) for t in tables])


def foreign_key_violations(s: Snapshot, child: str, column: str, parent: str) -> DataFrame:
    parents = s.raw(parent).select(F.col("id").alias("_parent_id"))
    rows = s.raw(child).filter(F.col(column).isNotNull()).select("id", column)
    missing = rows.join(parents, rows[column] == parents["_parent_id"], "left_anti")
    if child in REPEATED_KEYS:
        missing = missing.dropDuplicates(["id"])
    return missing.select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                          "id", F.col(column).alias("missing_id"))


def check_foreign_keys(s: Snapshot) -> DataFrame:
    """References to parent rows that do not exist; NULL references are not listed."""
    return _union([foreign_key_violations(s, c, col, p) for c, col, p in FOREIGN_KEYS])


def check_rating_range(reviews: DataFrame) -> DataFrame:
    """Reviews rated outside 1..5; the bounds pass."""
    lo, hi = RATING_RANGE
    return reviews.filter((F.col("rating") < lo) | (F.col("rating") > hi)).select("id", "rating")


def check_string_lengths(s: Snapshot) -> DataFrame:
    """Text longer than its column allows, counted in Unicode characters."""
    by_table: dict[str, list[tuple[str, int]]] = {}
    for table, column, limit in STRING_LIMITS:
        by_table.setdefault(table, []).append((column, limit))
    frames = []
    for table, cols in by_table.items():
        checks = F.array(*[F.when(F.length(c) > limit,
                                  F.struct(F.lit(c).alias("column_name"),
                                           F.length(c).alias("length")))
                           for c, limit in cols])
        frames.append(s.table(table)
                      .select("id", F.explode(F.array_compact(checks)).alias("v"))
                      .select(F.lit(table).alias("table_name"), "v.column_name", "id", "v.length"))
    return _union(frames)


def order_line_rule(discount="discount", quantity="quantity"):
    """The order-line rule: 'discount' outside 0..100 first, then 'quantity' <= 0."""
    lo, hi = DISCOUNT_RANGE
    d, q = F.col(discount), F.col(quantity)
    return (F.when((d < lo) | (d > hi), F.lit("discount"))
            .when(q <= 0, F.lit("quantity")))


def validate_order_lines(lines: DataFrame) -> DataFrame:
    """Lines the order-line rule rejects, one row per line id; NULL discounts pass."""
    return (lines.select("id", order_line_rule().alias("rule"))
            .filter(F.col("rule").isNotNull()))


def _row_rule_flags(s: Snapshot, table: str) -> DataFrame:
    """Per id of ``table``: row copies and the failures of the rules that look at one row.

    One shuffle by id serves all of them: it counts the rows holding each id
    and keeps, per id, how many mandatory columns are NULL, how many texts
    are too long and whether the rating or order-line rule fails. Rows
    repeated under one id are equal, so the per-id maximum is the row's value.
    """
    cols = [c for c in mandatory_columns(table) if c != "id"]
    nulls = sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
    limits = [(c, n) for t, c, n in STRING_LIMITS if t == table]
    too_long = sum((F.coalesce((F.length(c) > n).cast("int"), F.lit(0)) for c, n in limits),
                   F.lit(0))
    lo, hi = RATING_RANGE
    rating = (((F.col("rating") < lo) | (F.col("rating") > hi)).cast("int")
              if table == "reviews" else F.lit(0))
    line = (order_line_rule().isNotNull().cast("int") if table == "order_details" else F.lit(0))
    return (s.raw(table).groupBy("id")
            .agg(F.count("*").alias("copies"), F.max(nulls).alias("not_null"),
                 F.max(too_long).alias("string_length"), F.max(rating).alias("rating_range"),
                 F.max(line).alias("order_line"))
            .select(F.lit(table).alias("table_name"), "copies", "not_null", "string_length",
                    "rating_range", "order_line"))


def data_quality_report(s: Snapshot) -> DataFrame:
    """Violation counts per (table, rule) over all checks, in one table.

    Each table is read once for its row-level rules and primary key, once
    per foreign key it holds and once per unique key.
    """
    rules = ["primary_key", "not_null", "string_length", "rating_range", "order_line"]
    stacked = ", ".join(f"'{r}', {r}" for r in rules)
    row_rules = (_union([_row_rule_flags(s, t) for t in SHOP_TABLES])
                 .groupBy("table_name")
                 .agg(F.sum((F.col("copies") > 1).cast("long")).alias("primary_key"),
                      *[F.sum(c).cast("long").alias(c) for c in rules[1:]])
                 .select("table_name", F.expr(f"stack({len(rules)}, {stacked}) AS (rule, violations)")))
    frames = [row_rules]
    frames.append(check_unique(s).groupBy("table_name").agg(F.count("*").alias("violations"))
                  .withColumn("rule", F.lit("unique")))
    frames.append(check_foreign_keys(s).groupBy("table_name").agg(F.count("*").alias("violations"))
                  .withColumn("rule", F.lit("foreign_key")))
    return (_union([f.select("table_name", "rule", F.col("violations").cast("bigint")) for f in frames])
            .filter(F.col("violations") > 0))


def validate_order_requests(requests: DataFrame, customers: DataFrame,
                            products: DataFrame) -> DataFrame:
    """Every distinct request with its first failing reason (NULL when it can be placed).

    Reasons in order: unknown_customer, unknown_product, bad_quantity (NULL or
    <= 0), bad_discount (outside 0..100, a NULL discount meaning 0).
    """
    lo, hi = DISCOUNT_RANGE
    c = customers.select(F.col("id").alias("customer_id"), F.lit(True).alias("_known_customer"))
    p = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known_product"))
    disc = F.coalesce(F.col("discount"), F.lit(0))
    reason = (F.when(F.col("_known_customer").isNull(), F.lit("unknown_customer"))
              .when(F.col("_known_product").isNull(), F.lit("unknown_product"))
              .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit("bad_quantity"))
              .when((disc < lo) | (disc > hi), F.lit("bad_discount")))
    return (requests.join(c, "customer_id", "left").join(p, "product_id", "left")
            .withColumn("reason", reason)
            .drop("_known_customer", "_known_product"))


def guard_negative_stock(changes: DataFrame) -> DataFrame:
    """Changes that would set stock below zero; 0 passes."""
    return (changes.filter(F.col("current_stock").isNotNull() & (F.col("current_stock") < 0))
            .select("change_id", "product_id", "current_stock"))


def labor_jump(new: str = "new_labor_price", old: str = "old_labor_price"):
    """True when a labour price more than doubles or falls below a tenth; bounds pass."""
    return (F.col(new) > F.col(old) * F.lit(2.0)) | (F.col(new) < F.col(old) * F.lit(0.1))


def guard_labor_price_change(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Labour price changes jumping against the stored labour price of the product."""
    old = products.select(F.col("id").alias("product_id"),
                          F.col("labor_price").alias("old_labor_price"))
    return (changes.filter(F.col("labor_price").isNotNull())
            .select("change_id", "product_id", F.col("labor_price").alias("new_labor_price"))
            .join(old, "product_id", "inner")
            .filter(labor_jump())
            .select("change_id", "product_id", "old_labor_price", "new_labor_price"))


def category_delete_blockers(categories: DataFrame, products: DataFrame,
                             ids: DataFrame | None = None) -> DataFrame:
    """Listed categories that still have products, with their product count.

    ``ids`` lists the categories to delete (all of them by default). A delete
    with any blocker is refused as a whole.
    """
    listed = (ids if ids is not None else categories.select("id")).select(
        F.col("id").alias("category_id")).distinct()
    counts = products.groupBy("category_id").agg(F.count("*").alias("product_count"))
    return listed.join(counts, "category_id", "inner").select("category_id", "product_count")


def delete_categories(categories: DataFrame, products: DataFrame,
                      ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Delete the listed categories as one statement: all of them, or none if any is in use.

    Returns (blockers, remaining). Whether the statement is refused is one
    boolean, taken with a single emptiness test of the blockers.
    """
    blockers = category_delete_blockers(categories, products, ids)
    if not blockers.isEmpty():
        return blockers, categories
    listed = ids if ids is not None else categories.select("id")
    return blockers, categories.join(listed.select("id"), "id", "left_anti")


# DuckDB statements of the checks over the raw tables, used to test them.
def _pk_sql(table: str) -> str:
    return (f"SELECT '{table}' AS table_name, id, COUNT(*) AS copies FROM {table} "
            f"GROUP BY id HAVING COUNT(*) > 1")


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(_pk_sql(t) for t in SHOP_TABLES)


def _unique_sql(table: str, rule: str, cols: list[str], text: bool) -> str:
    keys = ", ".join(f"lower(rtrim({c}))" if text else c for c in cols)
    return f"""
SELECT '{table}' AS table_name, '{rule}' AS rule, id FROM (
  SELECT id, COUNT(*) OVER (PARTITION BY {keys}) AS n FROM (SELECT DISTINCT * FROM {table})
) WHERE n > 1"""


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(_unique_sql(*u) for u in UNIQUE_KEYS)


def _not_null_sql(table: str) -> str:
    src = f"(SELECT DISTINCT * FROM {table})" if table in REPEATED_KEYS else table
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, id FROM {src} WHERE {c} IS NULL"
        for c in mandatory_columns(table) if c != "id")


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(_not_null_sql(t) for t in SHOP_TABLES)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{c}' AS table_name, '{col}' AS column_name, id, {col} AS missing_id "
    f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT id FROM {p})"
    for c, col, p in FOREIGN_KEYS)

CHECK_RATING_RANGE_SQL = "SELECT id, rating FROM reviews WHERE rating < 1 OR rating > 5"

CHECK_STRING_LENGTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, id, CAST(length({c}) AS INTEGER) AS length "
    f"FROM {t} WHERE length({c}) > {n}" for t, c, n in STRING_LIMITS)

VALIDATE_ORDER_LINES_SQL = """
SELECT DISTINCT id, CASE WHEN discount < 0 OR discount > 100 THEN 'discount' ELSE 'quantity' END AS rule
FROM order_details WHERE discount < 0 OR discount > 100 OR quantity <= 0
"""

DATA_QUALITY_REPORT_SQL = f"""
SELECT table_name, 'primary_key' AS rule, COUNT(*) AS violations FROM ({CHECK_PRIMARY_KEYS_SQL}) GROUP BY 1
UNION ALL SELECT table_name, 'unique', COUNT(*) FROM ({CHECK_UNIQUE_SQL}) GROUP BY 1
UNION ALL SELECT table_name, 'not_null', COUNT(*) FROM ({CHECK_NOT_NULL_SQL}) GROUP BY 1
UNION ALL SELECT table_name, 'foreign_key', COUNT(*) FROM ({CHECK_FOREIGN_KEYS_SQL}) GROUP BY 1
UNION ALL SELECT 'reviews', 'rating_range', COUNT(DISTINCT id) FROM ({CHECK_RATING_RANGE_SQL}) HAVING COUNT(*) > 0
UNION ALL SELECT table_name, 'string_length', COUNT(*) FROM ({CHECK_STRING_LENGTHS_SQL}) GROUP BY 1
UNION ALL SELECT 'order_details', 'order_line', COUNT(*) FROM ({VALIDATE_ORDER_LINES_SQL}) HAVING COUNT(*) > 0
"""

VALIDATE_ORDER_REQUESTS_SQL = """
SELECT seq, reason FROM (
  SELECT r.seq,
    CASE WHEN r.customer_id NOT IN (SELECT id FROM customers) THEN 'unknown_customer'
         WHEN r.product_id NOT IN (SELECT id FROM products) THEN 'unknown_product'
         WHEN r.quantity IS NULL OR r.quantity <= 0 THEN 'bad_quantity'
         WHEN COALESCE(r.discount, 0) < 0 OR COALESCE(r.discount, 0) > 100 THEN 'bad_discount'
    END AS reason
  FROM (SELECT DISTINCT * FROM order_requests) r
) WHERE reason IS NOT NULL
"""

GUARD_NEGATIVE_STOCK_SQL = """
SELECT DISTINCT change_id, product_id, current_stock FROM product_updates
WHERE current_stock IS NOT NULL AND current_stock < 0
"""

GUARD_LABOR_PRICE_CHANGE_SQL = """
SELECT u.change_id, u.product_id, p.labor_price AS old_labor_price, u.labor_price AS new_labor_price
FROM (SELECT DISTINCT change_id, product_id, labor_price FROM product_updates WHERE labor_price IS NOT NULL) u
JOIN products p ON p.id = u.product_id
WHERE u.labor_price > p.labor_price * 2.0 OR u.labor_price < p.labor_price * 0.1
"""

DELETE_CATEGORIES_SQL = """
SELECT c.id AS category_id, COUNT(*) AS product_count
FROM categories c JOIN products p ON p.category_id = c.id GROUP BY c.id
"""

DEDUPE_ORDER_LINES_SQL = """
SELECT DISTINCT id, product_id, order_id, quantity, unit_price, discount FROM order_details
"""
