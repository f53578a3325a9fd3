"""Mixing of sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinery.llm.tables import stored
from joinery.operators.ranges import earlier_ranges, in_ranges


def words(text: Column) -> Column:
    """Words of a text, cut at ASCII white space only."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """Target size of each source, from one row (source, source_size) per source.

    Sources weigh ``weights`` in turn, by code point, null last, and share the
    total by weight. No target passes ``most`` times its source: what is cut
    off is shared again among the others. All shares end at the same level per
    unit of weight, so sources reach their limit in the order of limit per
    weight, and one pass in that order finds the level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    levels = weighed.withColumn("level", F.when(level * F.col("weight") <= limit, level))
    level = F.max("level").over(everything)
    return levels.select("source", "source_size",
                         F.when(level.isNull(), limit).otherwise(F.least(limit, level * F.col("weight"))).alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0, seed: int = 17,
        ranges: int | None = None) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Returns doc_id, size (words), source, source_size, target and taken, one
    row per input row. While a source's target covers it whole, every document
    is taken once per epoch. What then remains is filled by sampling: a
    document draws an exponential key divided by its quality weight (the share
    of distinct words, on a log scale), and documents enter in key order until
    the remaining budget is met as nearly as whole documents allow. Keys are
    hashes, so a rerun takes the same documents.

    Null or empty texts have size 0 and take nothing; a null source is a
    source of its own; repeated rows count once each; other columns are ignored.

    All documents are sorted by source and key and cut into even ranges
    (``ranges`` of them, else as many as the session's shuffle partitions), which are
    chained by their summed sizes, so no task holds a whole source.
    """
    found = words(F.coalesce("text", F.lit("")))
    sized = (docs.select("doc_id", "source", found.alias("w"), F.xxhash64("text").alias("text_hash"))
             .select("doc_id", "source", "text_hash", F.size("w").cast("long").alias("size"),
                     F.size(F.array_distinct("w")).alias("distinct")))
    quality = F.when(F.col("size") > 1, F.greatest(F.log(F.col("distinct") + 1) / F.log(F.col("size") + 1), F.lit(0.1))).otherwise(1.0)
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), 11) + 0.5) / F.lit(2.0 ** 53)
    key = -F.log(draw) / quality
    # Stored before it is dealt out, as that reads its rows twice.
    keyed = stored(sized.select("doc_id", "source", "size", "text_hash", key.alias("key")))
    keyed = in_ranges(keyed, "source", "key", "doc_id", "text_hash", ranges=ranges)

    range_sizes = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    range_sizes = range_sizes.select(F.col("source").alias("of_source"), F.col("range").alias("of_range"),
                                     F.coalesce(F.sum("range_size").over(earlier_ranges("source")), F.lit(0)).alias("ranges_before"))
    targets = source_targets(keyed.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    plan = range_sizes.join(targets, F.col("of_source").eqNullSafe(F.col("source"))).drop("source")

    in_range = Window.partitionBy("source", "range").orderBy("key", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    ordered = keyed.withColumn("before", F.coalesce(F.sum("size").over(in_range), F.lit(0)))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    enters = F.col("ranges_before") + F.col("before") + F.col("size") / 2 <= rest
    return (ordered.join(plan, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("range") == F.col("of_range")))
            .select("doc_id", "size", "source", "source_size", "target",
                    ((epochs + enters.cast("int")) * F.col("size")).cast("long").alias("taken")))
