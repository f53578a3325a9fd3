"""Batch business operations: one call handles a whole table of requests.

Each operation gives the same result as running the shop's procedure once
per request in ``seq`` order. Order dependence is resolved with aggregates
(the first valid request per key wins) instead of a sequential loop, and
every changed table is derived from the same outcomes frame so the new
tables agree with one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.functions.expressions import line_total, text_key
from joinery.model import COLUMN_DEFAULTS
from joinery.operators.changes import allocate_ids


def add_stock(products: DataFrame, deltas: DataFrame) -> DataFrame:
    """Products with ``delta`` (per product_id) added to current_stock, as BIGINT."""
    d = deltas.groupBy("product_id").agg(F.sum("delta").alias("_delta"))
    return (products.join(d.withColumnRenamed("product_id", "id"), "id", "left")
            .withColumn("current_stock", (F.col("current_stock").cast("bigint")
                                          + F.coalesce("_delta", F.lit(0)).cast("bigint")))
            .drop("_delta"))


def complete_production(products: DataFrame, production_orders: DataFrame,
                        requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Complete the requested production orders: stock up, orders removed.

    ``requests`` holds ``production_order_id``. Unknown ids and repeats are
    no-ops; an order whose product is unknown is removed without a stock
    change. Returns (products, open production orders).
    """
    ids = requests.select(F.col("production_order_id").alias("id")).distinct()
    done = production_orders.join(ids, "id", "left_semi")
    new_products = add_stock(products, done.select("product_id", F.col("quantity").alias("delta")))
    remaining = production_orders.join(ids, "id", "left_anti")
    return new_products, remaining


def cancel_orders(products: DataFrame, orders: DataFrame, lines: DataFrame,
                  requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Cancel orders in ``seq`` order; return (outcomes, products, orders, lines).

    The first request for an existing order cancels it; later requests for
    it, and requests for unknown orders, get status 50001. A cancelled order
    returns every line's quantity to stock, whatever its sign, and loses
    its lines and header. ``lines`` must hold one row per line id.
    """
    known = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_known"))
    first = (requests.join(known, "order_id", "inner")
             .groupBy("order_id").agg(F.min("seq").alias("_first")))
    outcomes = (requests.join(first, "order_id", "left")
                .select("seq", "order_id",
                        F.when(F.col("seq") == F.col("_first"), F.lit("cancelled"))
                        .otherwise(F.lit("50001")).alias("status")))
    cancelled = first.select("order_id")
    returned = lines.join(cancelled, "order_id", "left_semi").select(
        "product_id", F.col("quantity").alias("delta"))
    new_products = add_stock(products, returned)
    new_orders = orders.join(cancelled.withColumnRenamed("order_id", "id"), "id", "left_anti")
    new_lines = lines.join(cancelled, "order_id", "left_anti")
    return outcomes, new_products, new_orders, new_lines


REGISTRATION_FIELDS = ["first_name", "last_name", "email", "address_line_1", "city", "country"]


def register_customers(customers: DataFrame, addresses: DataFrame,
                       requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Register customers with one address each; return (outcomes, customers, addresses).

    A request missing a mandatory field is rejected (missing_field); otherwise
    it is rejected (email_taken) when the email, ignoring case and trailing
    blanks, belongs to an existing customer or an earlier accepted request.
    Since rejected requests take nothing, the earliest valid request per
    email wins, which an aggregate per email finds without ordering the
    batch. Accepted requests get consecutive customer ids above the largest
    existing one, in ``seq`` order, and an address id from the same range
    above the largest address id.
    """
    missing = F.lit(False)
    for c in REGISTRATION_FIELDS:
        missing = missing | F.col(c).isNull()
    r = requests.withColumn("_missing", missing).withColumn("_email", text_key("email"))
    taken = customers.select(text_key("email").alias("_email")).distinct()
    valid = r.filter(~F.col("_missing")).join(taken, "_email", "left_anti")
    winners = valid.groupBy("_email").agg(F.min("seq").alias("seq"))
    accepted = allocate_ids(winners.select("seq"), "seq", customers, "customer_id")
    accepted = allocate_ids(accepted, "seq", addresses, "address_id")
    outcomes = (r.join(accepted, "seq", "left")
                .select("seq",
                        F.when(F.col("customer_id").isNotNull(), F.lit("registered"))
                        .otherwise(F.lit("rejected")).alias("status"),
                        F.when(F.col("_missing"), F.lit("missing_field"))
                        .when(F.col("customer_id").isNull(), F.lit("email_taken")).alias("reason"),
                        "customer_id", "address_id"))
    new_rows = requests.join(accepted, "seq", "inner")
    new_customers = customers.unionByName(new_rows.select(
        F.col("customer_id").alias("id"), "first_name", "last_name", "email"))
    new_addresses = addresses.unionByName(new_rows.select(
        F.col("address_id").alias("id"), "customer_id", "address_line_1",
        F.lit(None).cast("string").alias("address_line_2"), "city",
        F.lit(None).cast("string").alias("state"), "postal_code", "country"))
    return outcomes, new_customers, new_addresses


def add_products(products: DataFrame, categories: DataFrame,
                 requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add products by category name; return (outcomes, products).

    A request whose category name matches no category, ignoring case and
    trailing blanks, is skipped and uses no id. Added products get
    consecutive ids above the largest existing one in ``seq`` order, stock 0,
    the default margin and no bill of materials.
    """
    cats = (categories.groupBy(text_key("category_name").alias("_cat"))
            .agg(F.min("id").alias("category_id")))
    matched = requests.withColumn("_cat", text_key("category_name")).join(cats, "_cat", "left")
    added = allocate_ids(matched.filter(F.col("category_id").isNotNull()).select("seq"), "seq",
                         products, "product_id")
    outcomes = (matched.join(added, "seq", "left")
                .select("seq",
                        F.when(F.col("product_id").isNotNull(), F.lit("added"))
                        .otherwise(F.lit("skipped")).alias("status"),
                        "product_id",
                        F.when(F.col("product_id").isNotNull(), F.col("category_id"))
                        .alias("category_id")))
    defaults = COLUMN_DEFAULTS["products"]
    new_rows = (matched.join(added, "seq", "inner")
                .select(F.col("product_id").alias("id"), "name", "labor_price",
                        F.lit(0).alias("current_stock"), "production_time_hours", "category_id",
                        F.lit(defaults["margin"]).alias("margin")))
    return outcomes, products.unionByName(new_rows)


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """(customer_id, survivor_id) of customers whose email an earlier customer has.

    Emails match ignoring case and trailing blanks; blank ones match nobody.
    """
    known = customers.select("id", text_key("email").alias("email")).filter("trim(email) != ''")
    first = known.groupBy("email").agg(F.min("id").alias("survivor_id"))
    return (known.join(first, "email").filter("id > survivor_id")
            .select(F.col("id").alias("customer_id"), "survivor_id").distinct())


def refund_cancelled_orders(products: DataFrame, orders: DataFrame, lines: DataFrame, shipments: DataFrame,
                            payments: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Cancel every order with a line of a non-positive quantity, its shipments included; return (refunds, tables).

    The deletes follow the references: shipments and lines before the orders
    they name. Payments stay, as they still have to be refunded. ``lines`` must hold one
    row per line id. Refunds hold, per deleted shipment, shipment_id,
    order_id, payment_id, the payment's transaction_id, order_value, and
    still_used if a remaining shipment names the same payment. ``tables`` holds what is left of
    products, shop_orders, order_details and shipments.
    """
    faulty = lines.filter("quantity <= 0").groupBy("order_id").agg(F.min("id").alias("seq"))
    outcomes, new_products, new_orders, new_lines = cancel_orders(products, orders, lines, faulty)
    cancelled = outcomes.filter("status = 'cancelled'").select("order_id")
    remaining = shipments.join(cancelled, "order_id", "left_anti")
    values = (lines.join(cancelled, "order_id", "left_semi").groupBy("order_id")
              .agg(F.coalesce(F.sum(line_total()), F.lit(0.0)).alias("order_value")))
    refunds = (shipments.join(values, "order_id")
               .join(payments.select(F.col("id").alias("payment_id"), "transaction_id"), "payment_id", "left")
               .join(remaining.select("payment_id", F.lit(True).alias("used")).distinct(), "payment_id", "left")
               .select(F.col("id").alias("shipment_id"), "order_id", "payment_id", "transaction_id", "order_value",
                       F.coalesce("used", F.lit(False)).alias("still_used")))
    return refunds, {"products": new_products, "shop_orders": new_orders, "order_details": new_lines, "shipments": remaining}
