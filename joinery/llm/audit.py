"""What each of several document filters removes, in every order in which they could run.

Each filter has a posting list: the sorted ids of the documents that fail it.
Unions and differences of these lists say how many documents any set of
filters leaves, and every figure of the audit is a sum of such counts.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from joinery.llm.tables import stored

WHITE = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FILTERS = "ABCDE"
# What a row of the merged id stream tells about its document.
DOCUMENT, FIRST_COPY, GOOD, TOXIC = range(4)


def judge(docs: DataFrame) -> DataFrame:
    """(doc_id, part, fails, text_key) of every document; bit i of ``fails`` stands for the i-th of filters A to D.

    A: under 200 words; B: fewer distinct words than half of all; C: capitals
    A-Z are over 3% of the characters; D: holds one of ``#$%&*|``.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
                        F.split(F.btrim(text, F.lit(WHITE)), r"[\x20\x09-\x0D]+").alias("words"))
    # An empty text splits into one empty word.
    counted = split.select("*", F.when(F.col("words")[0] == "", 0).otherwise(F.size("words")).alias("n_words"),
                           F.size(F.array_distinct("words")).alias("n_distinct"), F.length("text").alias("n_chars"))
    capitals = F.col("n_chars") - F.length(F.translate("text", CAPITALS, ""))
    fails = [F.col("n_words") < 200, 100 * F.col("n_distinct") < 50 * F.col("n_words"),
             100 * capitals > 3 * F.col("n_chars"), F.col("text").rlike(r"[#$%&*|]")]
    bits = sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))
    return counted.select(F.col("doc_id").cast("long").alias("doc_id"), "part", bits.alias("fails"),
                          F.unhex(F.sha2("text", 256)).alias("text_key"))


def found(ids: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` the sorted list ``among`` holds."""
    if not len(among):
        return np.zeros(len(ids), bool)
    return among[np.minimum(np.searchsorted(among, ids), len(among) - 1)] == ids


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The union of two sorted lists without common ids; the stable sort gallops through both runs."""
    return np.sort(np.concatenate([a, b]), kind="stable")


def unions(lists: list[np.ndarray]) -> list[np.ndarray]:
    """The union of every set of posting lists; bit i of a union's number says that list i is in it."""
    out = [np.empty(0, np.int64)]
    for ids in lists:
        out += [merged(union, ids[~found(ids, union)]) for union in out]
    return out


def _counts(parts: np.ndarray, ids: np.ndarray, kinds: np.ndarray, fails: np.ndarray):
    """Rows (part, mask, left, good, toxic) of one range of ids, all sorted by id."""
    documents = np.flatnonzero(kinds == DOCUMENT)
    documents = documents[np.unique(ids[documents], return_index=True)[1]]
    first, good, toxic = (ids[kinds == kind] for kind in (FIRST_COPY, GOOD, TOXIC))
    for part in sorted(set(parts[documents])):
        rows = documents[parts[documents] == part]
        here = ids[rows]
        lists = [here[fails[rows] >> i & 1 == 1] for i in range(4)] + [here[~found(here, first)]]
        n_good, n_toxic = found(here, good).sum(), found(here, toxic).sum()
        for mask, gone in enumerate(unions(lists)):
            yield (part, mask, len(here) - len(gone), int(n_good - found(gone, good).sum()),
                   int(n_toxic - found(gone, toxic).sum()))


def left_by_filters(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, left, good, toxic): documents that each set of filters leaves in each part.

    Documents, first copies of texts and labels travel as one stream of ids,
    dealt out in id ranges, so a large part or a common text is no larger task.
    """
    def stream(df: DataFrame, kind: int, part=F.lit(None), fails=F.lit(0)) -> DataFrame:
        return df.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(kind).alias("kind"),
                         part.cast("string").alias("part"), fails.cast("int").alias("fails"))

    first = judged.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"))
    ids = (stream(judged, DOCUMENT, F.col("part"), F.col("fails")).unionAll(stream(first, FIRST_COPY))
           .unionAll(stream(labels.filter("quality = 1"), GOOD)).unionAll(stream(labels.filter("toxic = 1"), TOXIC))
           .filter("doc_id is not null"))

    def run(batches):
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            ids = table.column("doc_id").to_numpy()
            # The last id may go on in the next batch.
            end = int(np.searchsorted(ids, ids[-1])) if len(ids) else 0
            held = table.slice(end)
            yield from counted(table.slice(0, end))
        if held is not None:
            yield from counted(held)

    def counted(table: pa.Table):
        if table.num_rows:
            columns = [table.column(c).to_numpy() for c in ("part", "doc_id", "kind", "fails")]
            rows = list(zip(*_counts(*columns)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows], ["part", "mask", "left", "good", "toxic"])

    return (ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "kind", "part", "fails")
            .mapInArrow(run, "part string, mask long, left long, good long, toxic long")
            .groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("left", "good", "toxic")]))


def steps() -> list[tuple]:
    """How the counts of filter sets add up to the figures of each step of each order.

    Rows (filter_order, step, filter, mask, kept, removed, fails, unique): the
    last four say how often the documents left by the set ``mask`` count.
    """
    everything, rows = (1 << len(FILTERS)) - 1, []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            own, name = 1 << i, "".join(FILTERS[j] for j in order)
            for mask, *signs in ((before, 0, 1, 0, 0), (before | own, 1, -1, 0, 0), (0, 0, 0, 1, 0), (own, 0, 0, -1, 0),
                                 (everything ^ own, 0, 0, 0, 1), (everything, 0, 0, 0, -1)):
                rows.append((name, step, FILTERS[i], mask, *signs))
            before |= own
    return rows


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of each of the 120 orders, per part.

    Filters A to D are those of ``judge``; E fails a document whose text a
    smaller doc_id has, in any part. ``docs`` holds doc_id, text and lang, which
    names the part; ``labels`` holds doc_id, quality and toxic. Returns part,
    filter_order, step (from 1), and the documents that are kept after the step,
    removed at it, redundant (fail its filter but left earlier), unique_fails
    (fail no other filter), good_lost and toxic_lost (removed with that label), and
    shapley: what the step's filter removes, summed over all orders.

    A null text counts as empty, a null lang as part ''. Rows without a doc_id
    are left out, as are labels of unknown documents. Of rows that share a doc_id
    one counts, the first by part and failed filters. Texts of any length are read
    whole, other columns are ignored, and an empty table gives no rows.
    """
    left = left_by_filters(stored(judge(docs)), labels)
    table = docs.sparkSession.createDataFrame(
        steps(), "filter_order string, step int, filter string, mask long, kept long, removed long, fails long, unique long")
    total = [F.sum(F.col("left") * F.col(c)).alias(c) for c in ("kept", "removed", "fails", "unique")]
    lost = [F.sum(F.col(c) * F.col("removed")).alias(f"{c}_lost") for c in ("good", "toxic")]
    # The table of steps has 3,600 rows, whatever the input.
    counts = (left.join(F.broadcast(table), "mask").groupBy("part", "filter_order", "step", "filter").agg(*total, *lost))
    every_order = Window.partitionBy("part", "filter")
    return counts.select("part", "filter_order", "step", "kept", "removed", (F.col("fails") - F.col("removed")).alias("redundant"),
                         F.col("unique").alias("unique_fails"), "good_lost", "toxic_lost",
                         F.sum("removed").over(every_order).alias("shapley"))
