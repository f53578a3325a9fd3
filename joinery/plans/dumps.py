"""Load another branch's export files: every statement typed, checked, priced and accounted for."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from joinery.functions.expressions import text_key
from joinery.functions.metrics import current_price
from joinery.model import (DEFAULT_AS_OF, DELIVERY_FOREIGN_KEYS, DELIVERY_STRING_LIMITS, DELIVERY_UNIQUE_KEYS,
                           DISCOUNT_RANGE, FOREIGN_KEYS, RATING_RANGE, SCHEMAS, STRING_LIMITS, UNIQUE_KEYS, mandatory_columns, table_path)
from joinery.session import work_dir
from joinery.sources.insert_dumps import split_statements, statement_values, typed_rows
from joinery.sources.tables import write_result, write_table

# Parents before children, so that each table is checked against the rows loaded before it.
LOAD_ORDER = ["categories", "suppliers", "shippers", "parts", "products", "product_elements", "customers", "addresses",
              "shop_orders", "order_details", "production_orders", "reviews", "payments", "shipments"]


def _rule_broken(name: str) -> Column:
    if name == "reviews":
        return ~F.col("rating").between(*RATING_RANGE)
    if name == "order_details":
        return F.coalesce(~F.col("discount").between(*DISCOUNT_RANGE), F.lit(False)) | (F.col("quantity") <= 0)
    return F.lit(False)


def statement_status(rows: DataFrame, name: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """Replace ``_reason`` by ``status``: the first rule that a typed row breaks, or ``loaded``.

    Of rows with the same id or unique key the one with the lowest line_id
    counts; ``loaded`` holds the rows of the parent tables.
    """
    too_long = [F.length(column) > most for table, column, most in STRING_LIMITS + DELIVERY_STRING_LIMITS
                if table == name]
    unfit = reduce(Column.__or__, [F.coalesce(x, F.lit(False)) for x in too_long], F.col("_reason").isNotNull())
    missing = reduce(Column.__or__, [F.col(c).isNull() for c in mandatory_columns(name)])
    rows = rows.withColumn("_fault", F.when(unfit, "unparsable").when(missing, "not_null"))
    repeated = F.lit(False)
    keys = [(["id"], False)] + [(cols, text) for table, _, cols, text in UNIQUE_KEYS + DELIVERY_UNIQUE_KEYS if table == name]
    for i, (cols, text) in enumerate(keys):
        # Faulty rows may lack a key; their own line_id keeps them from gathering in one task.
        key = [F.when(F.col("_fault").isNotNull(), F.col("line_id"))] + [text_key(c) if text else F.col(c) for c in cols]
        rows = rows.withColumn(f"_first{i}", F.min("line_id").over(Window.partitionBy(*key)))
        repeated = repeated | (F.col("line_id") > F.col(f"_first{i}"))
    lost = F.lit(False)
    for i, (_, column, parent) in enumerate(k for k in FOREIGN_KEYS + DELIVERY_FOREIGN_KEYS if k[0] == name):
        rows = rows.join(loaded[parent].select(F.col("id").alias(f"_parent{i}")), F.col(column) == F.col(f"_parent{i}"), "left")
        lost = lost | F.col(f"_parent{i}").isNull()
    status = (F.when(F.col("_fault").isNotNull(), F.col("_fault")).when(repeated, "repeated_key")
              .when(_rule_broken(name), "rule").when(lost, "foreign_key").otherwise("loaded"))
    return rows.select("line_id", *SCHEMAS[name].fieldNames(), status.alias("status"))


def load_insert_dumps(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                      out: str | None = None) -> DataFrame:
    """Load the statements of ``insert_dumps`` (line_id, line) into typed tables.

    Publishes each table's loaded rows, order lines priced, and the rejected
    lines with their status. Returns line_id, status and, for loaded order
    lines, unit_price: the price given or, at 0, the product's current price.
    """
    out = out or work_dir(spark, "load_insert_dumps")
    lines = spark.read.parquet(table_path(root, "insert_dumps")).select("line_id", "line")
    stmts = statement_values(split_statements(lines))
    stmts.write.partitionBy("table_name").parquet(f"{out}/statements")
    stmts = spark.read.schema(stmts.schema).parquet(f"{out}/statements")
    no_price = F.lit(None).cast("double").alias("unit_price")
    results = [stmts.filter("reason is not null").select("line_id", F.lit("unparsable").alias("status"), no_price)]
    loaded: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        rows = typed_rows(stmts.filter((F.col("table_name") == name) & F.col("reason").isNull()), name, as_of, "line_id")
        checked = statement_status(rows, name, loaded)
        if name == "order_details":
            prices = current_price(*(loaded[t] for t in ("products", "product_elements", "parts")))
            price = F.when(F.col("unit_price") == 0, F.coalesce("current_price", "unit_price")).otherwise(F.col("unit_price"))
            checked = checked.join(prices, "product_id", "left").withColumn("unit_price", price).drop("current_price")
        checked = write_result(checked, f"{out}/checked", name)
        loaded[name] = checked.filter("status = 'loaded'").select(*SCHEMAS[name].fieldNames())
        write_table(loaded[name], out, name)
        price = F.when(F.col("status") == "loaded", F.col("unit_price")).alias("unit_price")
        results.append(checked.select("line_id", "status", price if name == "order_details" else no_price))
    result = write_result(reduce(DataFrame.unionByName, results), out, "load_result")
    (lines.join(result.filter("status != 'loaded'").select("line_id", "status"), "line_id")
     .write.parquet(f"{out}/rejected_lines.parquet"))
    return result
