"""Take another branch's export files into the shop's own tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinery.model import DEFAULT_AS_OF, SCHEMAS, Snapshot, table_path
from joinery.operators.branches import merge_branch as merge
from joinery.plans.deliveries import delivery_snapshot, typed
from joinery.plans.dumps import LOAD_ORDER, load_insert_dumps
from joinery.session import work_dir
from joinery.sources.tables import write_result, write_table


def merge_branch(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Load ``insert_dumps`` and add what it holds to the shop's tables under new ids.

    Publishes every shop table with the added rows and the refused shipments.
    Returns line_id, status and new_id of every loaded line.
    """
    out = out or work_dir(spark, "merge_branch")
    load_insert_dumps(spark, root, as_of, f"{out}/branch")
    branch = {name: spark.read.parquet(table_path(f"{out}/branch/checked", name)).filter("status = 'loaded'")
              .select("line_id", *SCHEMAS[name].fieldNames()) for name in LOAD_ORDER}
    s: Snapshot = delivery_snapshot(spark, root)
    shop = {name: s.raw(name) for name in LOAD_ORDER if name != "shippers"}
    outcomes, added = merge(shop, branch)
    carriers = added["shippers"].select(F.col("id").alias("shipper_id"), "shipper_name")
    added["shipments"] = added["shipments"].join(carriers, "shipper_id")
    for name, rows in shop.items():
        write_table(typed(rows, name).unionByName(typed(added[name], name)), out, name)
    result = write_result(outcomes, out, "outcomes")
    refused = branch["shipments"].join(result.filter("status = 'refused'").select("line_id"), "line_id")
    refused.write.parquet(f"{out}/refused_shipments.parquet")
    return result
