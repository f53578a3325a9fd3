"""Erasing what identifies people while the sales figures stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.session import checkpoint

ERASED = "erased"


def erase_inactive_customers(customers: DataFrame, addresses: DataFrame, orders: DataFrame, shipments: DataFrame, reviews: DataFrame,
                             before: dt.date) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Make customers anonymous whose latest order is dated before ``before``; return (erased, tables).

    Orders without a date don't count, and customers without a dated order stay.
    Orders keep their customer id, so every sales report stays the same. An
    address that a shipment names keeps its id, customer, city and country; others
    go. Ratings stay without their texts. ``erased`` holds, per customer,
    last_order_date, addresses_deleted, addresses_blanked and reviews_cleared;
    ``tables`` holds the new customers, addresses and reviews.
    """
    latest = (orders.groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))
              .filter(F.col("last_order_date") < F.lit(before)))
    inactive = checkpoint(latest.join(customers.select(F.col("id").alias("customer_id")).distinct(), "customer_id"))
    mark = inactive.select("customer_id", F.lit(True).alias("_erased"))

    def blanked(df: DataFrame, texts: dict[str, str | None]) -> DataFrame:
        return df.withColumns({c: F.when(F.col("_erased"), F.lit(text)).otherwise(F.col(c)) for c, text in texts.items()})

    people = blanked(customers.join(mark.withColumnRenamed("customer_id", "id"), "id", "left"), {"first_name": ERASED, "last_name": ERASED})
    # Nobody's mailbox lies under this top-level domain, so the new addresses are free.
    email = F.concat(F.lit(f"{ERASED}-"), F.col("id").cast("string"), F.lit("@customers.invalid"))
    people = people.withColumn("email", F.when(F.col("_erased"), email).otherwise(F.col("email")))

    named = shipments.select(F.col("address_id").alias("id"), F.lit(True).alias("_named")).distinct()
    places = addresses.join(mark, "customer_id", "left").join(named, "id", "left")
    kept = blanked(places.filter("_erased is null or _named"),
                   {"address_line_1": ERASED, "address_line_2": None, "state": None, "postal_code": None})
    opinions = reviews.join(mark, "customer_id", "left")

    gone = places.filter("_erased").groupBy("customer_id").agg(F.count_if(F.col("_named").isNull()).alias("addresses_deleted"),
                                                               F.count_if("_named").alias("addresses_blanked"))
    cleared = opinions.filter("_erased").groupBy("customer_id").agg(F.count("review").alias("reviews_cleared"))
    erased = (inactive.join(gone, "customer_id", "left").join(cleared, "customer_id", "left")
              .fillna(0, ["addresses_deleted", "addresses_blanked", "reviews_cleared"]))
    return erased, {"customers": people.select(*customers.columns), "addresses": kept.select(*addresses.columns),
                    "reviews": blanked(opinions, {"review": None}).select(*reviews.columns)}


# DuckDB statement of the erased customers for orders before 2024, used to test them.
ERASE_INACTIVE_CUSTOMERS_SQL = """
WITH e AS (SELECT customer_id, MAX(order_date) AS last_order_date FROM shop_orders
           WHERE customer_id IN (SELECT id FROM customers) GROUP BY 1 HAVING MAX(order_date) < DATE '2024-01-01'),
a AS (SELECT customer_id, id IN (SELECT address_id FROM shipments WHERE address_id IS NOT NULL) AS named FROM addresses)
SELECT e.*, (SELECT COUNT(*) FROM a WHERE a.customer_id = e.customer_id AND NOT named) AS addresses_deleted,
       (SELECT COUNT(*) FROM a WHERE a.customer_id = e.customer_id AND named) AS addresses_blanked,
       (SELECT COUNT(review) FROM reviews r WHERE r.customer_id = e.customer_id) AS reviews_cleared
FROM e
"""
