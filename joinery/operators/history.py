"""What held at any past moment, rebuilt from a log of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joinery.operators.changes import merge_product_updates
from joinery.operators.ranges import in_ranges

VALUES = ("labor_price", "current_stock")


def product_history(products: DataFrame, changes: DataFrame, ranges: int | None = None) -> DataFrame:
    """Periods in which a product's labour price and stock stay the same.

    Returns product_id, valid_from, valid_to, labor_price and current_stock. A
    period holds from valid_from up to, not including, valid_to; a product's first one has no start and
    its last one no end. Each value comes from the latest change by time
    that gives it, of changes at one moment the one with the highest id;
    before the first, the stored value holds. Changes that the merge of the
    log refuses, and changes without a time, don't count. ``changes`` must hold one
    row per change_id.

    All moments are sorted by product and time and cut into even ranges, so a
    product with most of the log is many tasks. A range hands its last values
    and its first period's start to its neighbours.
    """
    _, refused = merge_product_updates(products, changes, ranges)
    accepted = changes.filter("changed_at is not null").join(refused.select("change_id"), "change_id", "left_anti")
    moments = accepted.groupBy("product_id", "changed_at").agg(
        *[F.max_by(v, F.when(F.col(v).isNotNull(), F.col("change_id"))).alias(v) for v in VALUES])
    stored = products.groupBy(F.col("id").alias("product_id")).agg(F.min(F.struct(*VALUES)).alias("s"))
    # The stored values come first: nulls sort before all times.
    first = stored.select("product_id", F.lit(None).cast(changes.schema["changed_at"].dataType).alias("changed_at"), *[f"s.{v}" for v in VALUES])
    rows = in_ranges(first.unionByName(moments), "product_id", "changed_at", ranges=ranges)

    time = F.struct(F.col("changed_at").isNotNull(), "changed_at")
    latest = [F.max_by(v, F.when(F.col(v).isNotNull(), time)).alias(v) for v in VALUES]
    earlier = Window.partitionBy("product_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    entering = rows.groupBy("product_id", "range").agg(*latest).select(
        "product_id", "range", *[F.last(v, True).over(earlier).alias(f"entering_{v}") for v in VALUES])
    here = Window.partitionBy("product_id", "range").orderBy("changed_at")
    so_far = here.rowsBetween(Window.unboundedPreceding, 0)
    known = rows.join(entering, ["product_id", "range"]).select(
        "product_id", "range", "changed_at", *[f"entering_{v}" for v in VALUES],
        *[F.coalesce(F.last(v, True).over(so_far), f"entering_{v}").alias(v) for v in VALUES])
    same = F.lit(True)
    for v in VALUES:
        before = F.when(F.row_number().over(here) == 1, F.col(f"entering_{v}")).otherwise(F.lag(v).over(here))
        same = same & F.col(v).eqNullSafe(before)
    periods = known.withColumn("same", same).filter("changed_at is null or not same")

    later = Window.partitionBy("product_id").orderBy("range").rowsBetween(1, Window.unboundedFollowing)
    following = periods.groupBy("product_id", "range").agg(F.min("changed_at").alias("starts")).select(
        "product_id", "range", F.min("starts").over(later).alias("next_range"))
    return periods.join(following, ["product_id", "range"]).select(
        "product_id", F.col("changed_at").alias("valid_from"),
        F.coalesce(F.lead("changed_at").over(here), "next_range").alias("valid_to"), *VALUES)
