"""Exact work along an order of rows, split into ranges so that no task holds a whole table or a hot group.

A range of rows is first reduced to a few numbers, the ranges are combined in
order, and every range is then worked out from what it starts with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from joinery.session import checkpoint

TURNS_PER_RANGE = 10_000


def in_ranges(df: DataFrame, *order: str, ranges: int | None = None) -> DataFrame:
    """``df`` with ``range``: consecutive ranges of ``order``, numbered in order.

    Ranges are sorted and stored, one partition each, so every later use sees the
    same ones. Their number is ``ranges``, or follows from the session's shuffle partitions.
    """
    dealt = df.repartitionByRange(*order) if ranges is None else df.repartitionByRange(ranges, *order)
    return checkpoint(dealt.sortWithinPartitions(*order).withColumn("range", F.spark_partition_id().cast("long")))


def earlier_ranges(*partition: str, by: str = "range"):
    """A window over one row per range, up to the range before."""
    return Window.partitionBy(*partition).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)


def number_rows(df: DataFrame, order: list[str], name: str, start: int = 1, ranges: int | None = None) -> DataFrame:
    """``df`` with ``name``: consecutive numbers from ``start`` in ``order``, which must be unique."""
    rows = in_ranges(df, *order, ranges=ranges)
    sizes = rows.groupBy("range").agg(F.count("*").alias("_rows"))
    before = sizes.select("range", F.coalesce(F.sum("_rows").over(earlier_ranges()), F.lit(0)).alias("_before"))
    # Each range is a sorted partition, in which these ids count up in their lower 33 bits.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1
    # One row per range, however many rows there are.
    return (rows.withColumn("_place", place).join(F.broadcast(before), "range")
            .withColumn(name, F.lit(start - 1).cast("long") + F.col("_before") + F.col("_place"))
            .drop("range", "_before", "_place"))


def running_total(df: DataFrame, group: str, turn: str, value: str, name: str, turns: int = TURNS_PER_RANGE) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the group's rows of earlier turns.

    ``turn`` is a whole number, unique within the group. A group is summed in
    ranges of ``turns`` turns, so a hot one is many tasks.
    """
    df = df.withColumn("_range", F.floor(F.col(turn) / turns))
    sums = df.groupBy(group, "_range").agg(F.sum(value).alias("_sum"))
    before = sums.select(group, "_range", F.coalesce(F.sum("_sum").over(earlier_ranges(group, by="_range")), F.lit(0)).alias("_before"))
    here = Window.partitionBy(group, "_range").orderBy(turn).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_here", F.coalesce(F.sum(value).over(here), F.lit(0))).join(before, [group, "_range"])
            .withColumn(name, F.col("_before") + F.col("_here")).drop("_range", "_before", "_here"))
