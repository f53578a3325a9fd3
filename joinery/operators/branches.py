"""Taking another branch's rows into the shop's own tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.functions.expressions import text_key
from joinery.model import DELIVERY_FOREIGN_KEYS, FOREIGN_KEYS
from joinery.operators.changes import allocate_ids, top_id
from joinery.session import checkpoint

REFERENCES = FOREIGN_KEYS + DELIVERY_FOREIGN_KEYS
# What tells that the shop already has a row of the branch.
SAME_ROW = {"categories": "category_name", "customers": "email", "payments": "transaction_id"}


def highest_id(shop: dict[str, DataFrame], table: str) -> int:
    """The highest id that a table holds or another table refers to, 0 if there is none."""
    named = [shop[child].select(F.col(column).alias("id")) for child, column, parent in REFERENCES if parent == table and child in shop]
    own = [shop[table].select("id")] if table in shop else []
    return top_id(reduce(DataFrame.unionByName, own + named))


def merge_branch(shop: dict[str, DataFrame], branch: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Give a branch's rows new ids and have them refer to each other by these; return (outcomes, added rows by table).

    ``branch`` holds tables with ``line_id``, parents before children, that keep
    all keys and references among themselves. A category, customer or payment
    that the shop has under the same name, email or transaction id, ignoring
    case and trailing blanks, is ``matched`` and takes the lowest such id. A
    shipment whose payment has one in the shop is ``refused``. All others are
    ``added`` under consecutive ids in line order, above every id in use.
    Outcomes hold line_id, status and new_id.
    """
    outcomes, added, new_ids = [], {}, {}
    for name, rows in branch.items():
        columns = rows.columns
        for child, column, parent in REFERENCES:
            if child == name:
                to = new_ids[parent].select(F.col("id").alias(column), F.col("new_id").alias("_to"))
                rows = rows.join(to, column).withColumn(column, F.col("_to")).drop("_to")
        rows = rows.select(*columns)
        status, taken = F.lit("added"), F.lit(None).cast("long")
        if name in SAME_ROW:
            key = text_key(SAME_ROW[name])
            known = shop[name].filter(key.isNotNull()).groupBy(key.alias("_key")).agg(F.min("id").alias("_taken"))
            rows = rows.withColumn("_key", key).join(known, "_key", "left").drop("_key")
            status, taken = F.when(F.col("_taken").isNotNull(), "matched").otherwise("added"), F.col("_taken")
        elif name == "shipments":
            paid = shop[name].select("payment_id", F.lit(True).alias("_paid")).distinct()
            rows = rows.join(paid, "payment_id", "left")
            status = F.when(F.col("_paid"), "refused").otherwise("added")
        judged = checkpoint(rows.select(*columns, status.alias("status"), taken.alias("_taken")))
        fresh = allocate_ids(judged.filter("status = 'added'").select("line_id"), "line_id", highest_id(shop, name))
        judged = checkpoint(judged.join(fresh, "line_id", "left").withColumn("new_id", F.coalesce("new_id", "_taken")).drop("_taken"))
        new_ids[name] = judged.select("id", "new_id")
        added[name] = judged.filter("status = 'added'").withColumn("id", F.col("new_id")).select(*[c for c in columns if c != "line_id"])
        outcomes.append(judged.select("line_id", "status", "new_id"))
    return reduce(DataFrame.unionByName, outcomes), added
