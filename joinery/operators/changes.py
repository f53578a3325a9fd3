"""Change rules: defaults, id allocation, checked inserts, price freezing and merges.

These operators take a batch of new or changed rows and return the rows to
keep, the rows to refuse and the new state, so a batch either lands whole
or is quarantined row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joinery.functions import metrics as m
from joinery.model import COLUMN_DEFAULTS, SCHEMAS, mandatory_columns
from joinery.operators.quality import order_line_rule
from joinery.operators.ranges import number_rows
from joinery.operators.scans import follow_prices

TASKS_PER_PRODUCT = 8


def apply_defaults(table: str, df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Add every column the source omits, filled with the schema default.

    A column that is present keeps its values, NULLs included; "today" and
    "now" defaults take the ``as_of`` clock. Columns without a default that
    the source omits come out NULL, for the checks to catch.
    """
    defaults = COLUMN_DEFAULTS.get(table, {})
    cols = []
    for f in SCHEMAS[table].fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            continue
        value = defaults.get(f.name)
        if value == "today":
            value = as_of.date()
        elif value == "now":
            value = as_of
        cols.append(F.lit(value).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def top_id(table: DataFrame) -> int:
    """The largest id of a table, 0 if it is empty."""
    return table.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def allocate_ids(new: DataFrame, order_col: str, base: DataFrame | int, id_col: str = "new_id", ranges: int | None = None) -> DataFrame:
    """Number ``new`` consecutively from ``max + 1`` in ``order_col`` order, which must be unique.

    ``base`` is either the table whose largest ``id`` the ids continue
    from (1 when it is empty) or that largest id itself.
    """
    return number_rows(new, [order_col], id_col, 1 + (base if isinstance(base, int) else top_id(base)), ranges)


def freeze_line_prices(lines: DataFrame, products: DataFrame, elements: DataFrame,
                       parts: DataFrame) -> DataFrame:
    """Replace a stored price of exactly 0 with the product's current price.

    Priced lines keep theirs, as do unpriced lines of unknown products, so a
    later cost change never reaches a frozen line.
    """
    # A best-seller's lines are dealt to several tasks, so every price goes to each of them.
    price = (m.current_price(products, elements, parts)
             .withColumn("_deal", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(TASKS_PER_PRODUCT - 1).cast("long")))))
    return (lines.withColumn("_deal", F.pmod(F.xxhash64("id"), F.lit(TASKS_PER_PRODUCT).cast("long")))
            .join(price, ["product_id", "_deal"], "left")
            .withColumn("unit_price", F.when((F.col("unit_price") == 0)
                                             & F.col("current_price").isNotNull(),
                                             F.col("current_price")).otherwise(F.col("unit_price")))
            .drop("current_price", "_deal"))


def check_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with the first rule it breaks, NULL when it can be inserted.

    Rules in order: not_null (any column but discount), foreign_key (order or
    product missing), discount and quantity (the order-line rule) and
    order_product (a line of the same order and product with a lower id).
    """
    mandatory = [c for c in mandatory_columns("order_details")]
    any_null = F.lit(False)
    for c in mandatory:
        any_null = any_null | F.col(c).isNull()
    o = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_order_ok"))
    p = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_product_ok"))
    # An order has few lines of one product. Lines without either break an earlier rule.
    first = F.min("id").over(Window.partitionBy("order_id", "product_id"))
    checked = lines.withColumn("_first_id", first).join(o, "order_id", "left").join(p, "product_id", "left")
    rule = (F.when(any_null, F.lit("not_null"))
            .when(F.col("_order_ok").isNull() | F.col("_product_ok").isNull(), F.lit("foreign_key"))
            .otherwise(order_line_rule()))
    rule = F.coalesce(rule, F.when(F.col("id") > F.col("_first_id"), F.lit("order_product")))
    return checked.withColumn("rule", rule).drop("_order_ok", "_product_ok", "_first_id")


def insert_order_lines(lines: DataFrame, orders: DataFrame, products: DataFrame,
                       elements: DataFrame, parts: DataFrame) -> DataFrame:
    """A checked insert of order lines: rule checks, then price freezing for accepted ones.

    Returns every line with ``accepted``, ``rule`` and the price it is stored at.
    """
    checked = check_order_lines(lines, orders, products)
    priced = freeze_line_prices(checked.filter(F.col("rule").isNull()), products, elements, parts)
    rejected = checked.filter(F.col("rule").isNotNull())
    cols = [f.name for f in SCHEMAS["order_details"].fields]
    return (priced.select(*cols, F.lit(True).alias("accepted"), "rule")
            .unionByName(rejected.select(*cols, F.lit(False).alias("accepted"), "rule")))


def merge_product_updates(products: DataFrame, changes: DataFrame, ranges: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply a change log to products in change_id order; return (products, refused).

    A NULL value leaves its column alone. A change is refused whole, and
    changes nothing, when its product is unknown, when it sets stock below
    0, or when it moves the labour price above 2.0 x or below 0.1 x of the
    price the product has at that moment. Only that last test depends on
    earlier changes, so only changes carrying a labour price are followed in
    order (``scans.follow_prices``). Every other decision, and
    the final values (the latest accepted non-NULL value per column), are
    plain joins and aggregates.
    """
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    c = changes.join(known, "product_id", "left")
    static_rule = (F.when(F.col("_known").isNull(), F.lit("unknown_product"))
                   .when(F.col("current_stock") < 0, F.lit("negative_stock")))
    c = c.withColumn("rule", static_rule).drop("_known")
    labor = c.filter(F.col("rule").isNull() & F.col("labor_price").isNotNull()).select(
        "product_id", "change_id", "labor_price")
    prices = products.select(F.col("id").alias("product_id"), F.col("labor_price").alias("base_price"))
    verdicts = follow_prices(labor.join(prices, "product_id"), "product_id", "change_id", "labor_price", "base_price",
                             ranges).withColumnRenamed("accepted", "labor_ok")
    c = (c.join(verdicts, "change_id", "left")
         .withColumn("rule", F.coalesce(F.col("rule"),
                                        F.when(~F.col("labor_ok"), F.lit("labor_price_jump"))))
         .drop("labor_ok"))
    refused = c.filter(F.col("rule").isNotNull()).select("change_id", "product_id", "rule")
    accepted = c.filter(F.col("rule").isNull())
    latest = (accepted.groupBy("product_id")
              .agg(F.max_by("labor_price", F.when(F.col("labor_price").isNotNull(),
                                                  F.col("change_id"))).alias("_labor"),
                   F.max_by("current_stock", F.when(F.col("current_stock").isNotNull(),
                                                    F.col("change_id"))).alias("_stock")))
    out = (products.join(latest.withColumnRenamed("product_id", "id"), "id", "left")
           .withColumn("labor_price", F.coalesce("_labor", "labor_price"))
           .withColumn("current_stock", F.coalesce("_stock", "current_stock"))
           .drop("_labor", "_stock"))
    return out, refused


# Grant matrix of the shop's three roles: (role, action, object, column, effect).
# "*" matches any object or column; DENY beats GRANT and no grant means denied.
GRANTS = [
    ("Manager", "SELECT", "*", "*", "GRANT"),
    ("Manager", "INSERT", "*", "*", "DENY"),
    ("Manager", "UPDATE", "*", "*", "DENY"),
    ("Manager", "DELETE", "*", "*", "DENY"),
    ("Manager", "EXECUTE", "order_value", "*", "GRANT"),
    ("Manager", "EXECUTE", "customer_total_spent", "*", "GRANT"),
    ("WarehouseWorker", "SELECT", "production_orders", "*", "GRANT"),
    ("WarehouseWorker", "SELECT", "products", "*", "GRANT"),
    ("WarehouseWorker", "SELECT", "order_details", "*", "GRANT"),
    ("WarehouseWorker", "UPDATE", "products", "current_stock", "GRANT"),
    ("WarehouseWorker", "EXECUTE", "complete_production", "*", "GRANT"),
    ("SalesPerson", "INSERT", "customers", "*", "GRANT"),
    ("SalesPerson", "SELECT", "customers", "*", "GRANT"),
    ("SalesPerson", "UPDATE", "customers", "*", "GRANT"),
    ("SalesPerson", "INSERT", "addresses", "*", "GRANT"),
    ("SalesPerson", "SELECT", "addresses", "*", "GRANT"),
    ("SalesPerson", "UPDATE", "addresses", "*", "GRANT"),
    ("SalesPerson", "SELECT", "products", "*", "GRANT"),
    ("SalesPerson", "EXECUTE", "production_cost", "*", "GRANT"),
    ("SalesPerson", "EXECUTE", "place_orders", "*", "GRANT"),
    ("SalesPerson", "EXECUTE", "quote_availability", "*", "GRANT"),
    ("SalesPerson", "EXECUTE", "register_customers", "*", "GRANT"),
    ("SalesPerson", "EXECUTE", "cancel_orders", "*", "GRANT"),
    ("SalesPerson", "INSERT", "shop_orders", "*", "GRANT"),
    ("SalesPerson", "INSERT", "order_details", "*", "GRANT"),
    ("SalesPerson", "DELETE", "order_details", "*", "GRANT"),
    ("SalesPerson", "DELETE", "shop_orders", "*", "GRANT"),
    ("SalesPerson", "SELECT", "suppliers", "*", "DENY"),
    ("SalesPerson", "SELECT", "parts", "*", "DENY"),
]

GRANTS_SCHEMA = "role string, action string, object string, column string, effect string"


def audit_role_actions(log: DataFrame, grants: DataFrame, key: str = "action_id") -> DataFrame:
    """Label each logged (role, action, object, column) allowed or denied.

    ``key`` identifies a log row. The grant matrix is a fixed list of a few
    dozen rows, so it is broadcast; a logged action matches a grant on role
    and action, with "*" standing for any object or column. A column-level
    grant covers only its column, so an action on the whole object needs a
    whole-object grant. DENY beats GRANT and no grant means denied.
    """
    g = F.broadcast(grants.select(F.col("role").alias("g_role"), F.col("action").alias("g_action"),
                                  F.col("object").alias("g_object"),
                                  F.col("column").alias("g_column"), "effect"))
    on = ((F.col("role") == F.col("g_role")) & (F.upper(F.col("action")) == F.col("g_action"))
          & ((F.col("g_object") == "*") | (F.col("g_object") == F.col("object")))
          & ((F.col("g_column") == "*") | (F.col("g_column") == F.col("column"))))
    verdict = (log.join(g, on, "left")
               .groupBy(*log.columns)
               .agg(F.bool_or(F.col("effect") == "DENY").alias("_denied"),
                    F.bool_or(F.col("effect") == "GRANT").alias("_granted")))
    return (verdict.withColumn("allowed", F.coalesce(F.col("_granted"), F.lit(False))
                               & ~F.coalesce(F.col("_denied"), F.lit(False)))
            .withColumn("decision", F.when(F.col("allowed"), F.lit("allowed"))
                        .otherwise(F.lit("denied")))
            .drop("_denied", "_granted"))


def grant_usage(log: DataFrame, grants: DataFrame) -> DataFrame:
    """How often and when last each granted right was used, to find those that can be revoked.

    ``log`` holds role, action, object, column and acted_at. Returns role,
    action, object and column of every GRANT, ``uses`` and ``last_used``. A right
    counts every action that it covers, also where another one covers it or a
    DENY forbids it; ``last_used`` is NULL if none of these has a time. The log is
    summed up by kind of action first, so the join sees a few rows.
    """
    kinds = log.groupBy("role", F.upper("action").alias("action"), "object", "column").agg(
        F.count("*").alias("n"), F.max("acted_at").alias("latest"))
    g, k = grants.filter("effect = 'GRANT'").alias("g"), kinds.alias("k")
    covered = F.expr("""g.role = k.role and g.action = k.action and g.object in ('*', k.object)
                        and (g.column = '*' or g.column = k.column)""")
    return (g.join(k, covered, "left").groupBy("g.role", "g.action", "g.object", "g.column")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("uses"), F.max("latest").alias("last_used")))


class RuleViolation(Exception):
    """A checked change was refused as a whole: the rows broke at least one rule."""


def enforce(rows: DataFrame, mode: str = "fail", rule: str = "rule") -> tuple[DataFrame, DataFrame]:
    """Split checked rows into (accepted, rejected) by their ``rule`` column.

    In ``fail`` mode the statement is all or nothing, as a trigger's rollback
    is: any rejected row raises :class:`RuleViolation` (one emptiness test).
    In ``quarantine`` mode both parts are returned.
    """
    rejected = rows.filter(F.col(rule).isNotNull())
    accepted = rows.filter(F.col(rule).isNull()).drop(rule)
    if mode == "fail":
        first = rejected.select(rule).limit(1).collect()
        if first:
            raise RuleViolation(f"batch refused: a row breaks rule {first[0][0]}")
    elif mode != "quarantine":
        raise ValueError(f"unknown mode {mode}")
    return accepted, rejected


def insert_rows(s, table: str, rows: DataFrame, as_of: dt.datetime,
                mode: str = "fail") -> tuple[DataFrame, DataFrame]:
    """A checked INSERT of ``rows`` into ``table`` of snapshot ``s``.

    Omitted columns take their defaults; then every rule of the schema is
    checked against the snapshot plus the batch: mandatory columns, foreign
    keys, rating range, text lengths, the order-line rule, ids already taken
    and unique keys already taken (by the table or an earlier id of the
    batch). Accepted order lines stored at price 0 get the product's current
    price. Returns (table with the accepted rows added, rejected rows with
    their rule); ``fail`` mode raises instead of returning rejects.
    """
    from joinery.functions.expressions import text_key
    from joinery.model import DELIVERY_UNIQUE_KEYS, UNIQUE_KEYS
    from joinery.operators.ingest import admission_rules

    batch = apply_defaults(table, rows, as_of)
    existing = s.table(table)
    both = (existing.withColumn("_new", F.lit(False))
            .unionByName(batch.withColumn("_new", F.lit(True))))
    checked = admission_rules(s.with_tables(**{table: both}), table, deliveries=True).filter("_new").drop("_new")
    taken = (existing.select("id").unionAll(batch.select("id"))
             .groupBy("id").agg((F.count("*") > 1).alias("_taken")))
    checked = (checked.join(taken, "id", "left")
               .withColumn("rule", F.when(F.col("_taken"), F.lit("primary_key"))
                           .otherwise(F.col("rule")))
               .drop("_taken"))
    for t, rule, cols, text in UNIQUE_KEYS + DELIVERY_UNIQUE_KEYS:
        if t != table:
            continue
        keys = [(text_key(c) if text else F.col(c)).alias(f"_k{i}") for i, c in enumerate(cols)]
        names = [f"_k{i}" for i in range(len(cols))]
        held = existing.select(*keys).distinct().withColumn("_held", F.lit(True))
        checked = (checked.select("*", *keys).join(held, names, "left")
                   .withColumn("rule", F.coalesce("rule", F.when(F.col("_held"), F.lit("unique"))))
                   .drop("_held", *names))
    accepted, rejected = enforce(checked, mode)
    if table == "order_details":
        accepted = freeze_line_prices(accepted, s.products, s.product_elements, s.parts)
    cols = [f.name for f in SCHEMAS[table].fields]
    return existing.unionByName(accepted.select(*cols)), rejected


def update_rows(s, table: str, changes: DataFrame,
                mode: str = "fail") -> tuple[DataFrame, DataFrame]:
    """A checked UPDATE by id: ``changes`` holds ``id`` and the columns it sets.

    Changed rows are checked as they would stand after the update against
    the schema's rules about the columns set (a changed row may not take a unique
    key that any other row holds), then against the update rules: stock may not go
    below 0 and a labour price may not more than double or fall below a
    tenth of the stored one (products), and the order-line rule holds
    (order lines). Unknown ids are ignored. Returns (updated table,
    rejected rows with their rule).
    """
    from joinery.functions.expressions import text_key
    from joinery.model import DELIVERY_UNIQUE_KEYS, UNIQUE_KEYS
    from joinery.operators.ingest import admission_rules
    from joinery.operators.quality import labor_jump

    existing = s.table(table)
    setting = [c for c in changes.columns if c != "id"]
    new = changes.select("id", *[F.col(c).alias(f"_new_{c}") for c in setting])
    joined = existing.join(new, "id", "inner")
    after = joined.select(*[F.col(f"_new_{f.name}").alias(f.name) if f.name in setting
                            else F.col(f.name) for f in SCHEMAS[table].fields])
    others = existing.join(changes.select("id"), "id", "left_anti")
    merged = s.with_tables(**{table: others.unionByName(after)})
    checked = (admission_rules(merged, table, deliveries=True, columns=setting)
               .join(changes.select("id"), "id", "left_semi"))
    for t, rule, cols, text in UNIQUE_KEYS + DELIVERY_UNIQUE_KEYS:
        if t != table or not set(cols) & set(setting):
            continue
        keys = [(text_key(c) if text else F.col(c)).alias(f"_k{i}") for i, c in enumerate(cols)]
        names = [f"_k{i}" for i in range(len(cols))]
        shared = (others.unionByName(after).select(*keys).groupBy(*names)
                  .agg((F.count("*") > 1).alias("_shared")))
        checked = (checked.select("*", *keys).join(shared, names, "left")
                   .withColumn("rule", F.coalesce("rule", F.when(F.col("_shared"), F.lit("unique"))))
                   .drop("_shared", *names))
    if table == "products":
        old = existing.select("id", F.col("labor_price").alias("old_labor_price"))
        checked = (checked.join(old, "id", "left")
                   .withColumn("rule", F.coalesce(
                       "rule",
                       F.when(F.lit("current_stock" in setting) & (F.col("current_stock") < 0), F.lit("negative_stock")),
                       F.when(F.lit("labor_price" in setting)
                              & labor_jump("labor_price", "old_labor_price"),
                              F.lit("labor_price_jump"))))
                   .drop("old_labor_price"))
    accepted, rejected = enforce(checked, mode)
    cols = [f.name for f in SCHEMAS[table].fields]
    updated = existing.join(accepted.select("id", F.struct(*cols).alias("_new")), "id", "left")
    return updated.select(*[F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c) for c in cols]), rejected


def restate_products(s, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bring products to their latest logged values by one checked update; return (products, outcomes).

    The latest value of a column is its last that is not NULL, by change id; a
    column with none keeps the stored value. An update counts whole or not at
    all. Outcomes hold, per product in the log, the rule that refused it
    (unknown_product, negative_stock or labor_price_jump), and its values afterwards.
    """
    def latest(column: str):
        return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("change_id"))).alias(f"new_{column}")

    logged = updates.groupBy("product_id").agg(latest("labor_price"), latest("current_stock"))
    stored = s.products.select(F.col("id").alias("product_id"), "labor_price", "current_stock")
    changes = logged.join(stored, "product_id").select(
        F.col("product_id").alias("id"), F.coalesce("new_labor_price", "labor_price").alias("labor_price"),
        F.coalesce("new_current_stock", "current_stock").alias("current_stock"))
    products, refused = update_rows(s, "products", changes, "quarantine")
    after = products.select(F.col("id").alias("product_id"), "labor_price", "current_stock", F.lit(True).alias("known"))
    outcomes = (logged.select("product_id").join(after, "product_id", "left")
                .join(refused.select(F.col("id").alias("product_id"), "rule"), "product_id", "left")
                .withColumn("rule", F.when(F.col("known").isNull(), "unknown_product").otherwise(F.col("rule"))))
    return products, outcomes.select("product_id", "rule", "labor_price", "current_stock")
