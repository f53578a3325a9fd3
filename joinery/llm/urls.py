"""URL allow and block rules, matched by a sorted sweep over reversed host names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinery.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Labels end in END in a sort key, so a host and its subdomains fill the interval up to NEXT.
END, NEXT = "\x00", "\x01"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def host_key(host: Column) -> Column:
    """The labels of a host from last to first, each with END behind it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), END), F.lit(END))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Points at which the active rules change, in the order of host keys: (key, stack).

    Each rule host opens an interval at its key and closes it after its last
    subdomain. What is active within it are its own rules and those of the
    hosts around it, found by its suffixes. Behind its end, the stack of the
    nearest host around it is active again.
    """
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"),
                         "verdict").filter("host is not null and verdict is not null")
    entry = F.struct((F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
                     "host", "path", "verdict")
    own = rules.groupBy("host").agg(F.collect_set(entry).alias("own"))
    labels = F.split("host", r"\.", -1)
    around = own.select("host", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)),
                                                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("outer"))
    stacks = (around.join(own.withColumnRenamed("host", "outer"), "outer").groupBy("host")
              .agg(F.flatten(F.collect_list("own")).alias("stack")))
    outside = (around.filter("outer != host").join(stacks.withColumnRenamed("host", "outer"), "outer")
               .groupBy("host").agg(F.max_by("stack", F.length("outer")).alias("outside")))
    stacks = stacks.join(outside, "host", "left").withColumn("key", host_key(F.col("host")))
    opens = stacks.select("key", "stack")
    closes = stacks.select(F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit(NEXT)).alias("key"),
                           F.coalesce("outside", F.slice("stack", 1, 0)).alias("stack"))
    return opens.unionByName(closes)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule that applies to each page's URL, and its verdict.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains where the URL's path starts with the rule's path; of several,
    the longest (host and path together, then the longer host) applies, and
    without any ``default`` does. Returns page_id, host, path, rule and verdict,
    one row per input row. A null URL, or one without ``://``, has no host and
    no rule. Other columns are ignored; rules without host or verdict are too.

    URLs and the points where active rules change are sorted together by host
    key, in ranges that may split one host's pages. Each URL takes the last
    point before it in its range, or the last one of the ranges before.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    changes = rule_stacks(rules).withColumn("is_url", F.lit(False))
    events = urls.withColumns({"key": host_key(F.col("host")), "is_url": F.lit(True)}).unionByName(changes, allowMissingColumns=True)
    ranges = stored(events.repartitionByRange("key", "is_url", "page_id", "path").withColumn("part", F.spark_partition_id()))

    last = ranges.groupBy("part").agg(F.max_by("stack", F.when(~F.col("is_url"), F.col("key"))).alias("stack"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("part", F.last("stack", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("part").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    swept = ranges.withColumn("active", F.last("stack", ignorenulls=True).over(so_far)).filter("is_url").join(carried, "part")

    def fits(rule: Column) -> Column:
        inside = (F.col("host") == rule["host"]) | F.endswith(F.col("host"), F.concat(F.lit("."), rule["host"]))
        return inside & F.startswith(F.col("path"), rule["path"])

    best = F.array_max(F.filter(F.coalesce("active", "carried"), fits))
    return (swept.withColumn("best", best)
            .select("page_id", "host", "path", F.concat("best.host", "best.path").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
