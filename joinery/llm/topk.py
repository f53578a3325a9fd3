"""Exact top-k search by inner product over a vector-approximation file.

Every vector component is kept as the number of a cell of its range. Cell
edges bound the score of any vector from above, so exact vectors are read in
the order of their bounds until no unread one can enter the result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinery.llm.text import columns

CELLS = 16
QUERIES_PER_BLOCK = 2048
VECTORS_PER_BLOCK = 8192
# Whole numbers are exact as doubles up to this size.
EXACT = 2.0 ** 53
LONGS = -(1 << 63), (1 << 63) - 1


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, dim, v) with one row per vec_id, without vectors that are null, empty, or hold null or non-finite components."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False)) & (F.size("embedding") > 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
            .select("vec_id", F.size("embedding").alias("dim"), F.col("embedding").alias("v")))


def scaled(data: bytes, dim: int, scale: int) -> np.ndarray:
    """The vectors of a block, each component x as floor(scale * x)."""
    return np.floor(np.frombuffer(data[1:], f"f{data[0]}").reshape(-1, dim).astype(float) * scale)


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers: as doubles where these are exact, else as Python's integers."""
    if (np.abs(vectors) @ np.abs(query)).max(initial=0) < EXACT:
        return vectors @ query
    whole = np.frompyfunc(int, 1, 1)
    return (whole(vectors) * whole(query)).sum(1)


class ApproximationFile:
    """Cells of a block of integer vectors, and the exact vectors behind them."""

    def __init__(self, ids: np.ndarray, exact: np.ndarray):
        self.ids, self.exact = ids, exact
        low, high = exact.min(0), exact.max(0)
        self.width = np.maximum(-(-(high - low + 1) // CELLS), 1)
        self.low = low
        self.cells = ((exact - low) // self.width).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score that each vector's cell allows, for each query."""
        # A positive query component is best met by the cell's upper edge, a negative one by its lower.
        lower = self.low + self.cells.astype(float) * self.width
        edge = np.where(queries > 0, queries, 0.0) @ (self.width - 1).astype(float)
        # Sums of large numbers are rounded, so they get as much room.
        rounding = np.abs(queries) @ (np.abs(self.low) + CELLS * self.width) / EXACT * 4 * queries.shape[1]
        return queries @ lower.T + (edge + rounding)[:, None]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        """(query, ids, scores) of each query's ``k`` best vectors but itself; ties go to smaller ids."""
        for i, (query_id, bound) in enumerate(zip(query_ids, self.bounds(queries))):
            query, read = queries[i], min(len(bound), 4 * k)
            while True:
                near = np.argpartition(-bound, read - 1)[:read] if read < len(bound) else np.arange(len(bound))
                near_ids = self.ids[near]
                other = near_ids != query_id
                near, near_ids = near[other], near_ids[other]
                scores = inner_products(self.exact[near], query)
                # Integers of any size can be ranked, but not by NumPy's lexsort.
                order = np.unique(scores, return_inverse=True)[1] if scores.dtype == object else scores
                best = np.lexsort((near_ids, -order))[:k]
                # An unread vector has no higher bound than any that was read.
                if read == len(bound) or len(best) == k and scores[best[-1]] > bound[near].min():
                    yield query_id, near_ids[best], scores[best]
                    break
                read = min(len(bound), 4 * read)


def packed(vectors: np.ndarray) -> bytes:
    """Vectors as bytes, headed by the size of a component."""
    return bytes([vectors.itemsize]) + vectors.tobytes()


def blocks(vectors: DataFrame, rows: int, total: int, name: str) -> DataFrame:
    """Vectors packed into blocks of about ``rows``, as bytes: (dim, ``name``, ids, data)."""
    count = max(1, math.ceil(total / rows))

    def gather(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id")
        return pd.DataFrame({"dim": [int(key[0])], name: [int(key[1])], "ids": [part["vec_id"].to_numpy().tobytes()],
                             "data": [packed(np.stack(part["v"]))]})

    return (vectors.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
            .groupBy("dim", name).applyInPandas(gather, f"dim int, {name} int, ids binary, data binary"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` vectors of highest score for each query row, by exact integer inner product.

    ``is_query`` picks the query rows by vec_id; every other vector of the same
    dimension is a candidate. Returns query_id, rank from 1, vec_id and score,
    ties to the smaller vec_id; fewer rows where there are fewer candidates.
    Vectors that ``usable`` leaves out take no part, of repeated vec_ids the
    smallest vector counts, and other columns are ignored. Components of any size are
    scored exactly; a score that no long can hold is given as the nearest long.

    Blocks of queries meet blocks of vectors, each of bounded size, and every
    pair of blocks gives at most ``k`` rows per query.
    """
    total = vectors.count()
    ready = usable(vectors)
    files = blocks(ready, VECTORS_PER_BLOCK, total, "block")
    n_blocks = max(1, math.ceil(total / VECTORS_PER_BLOCK))
    asked = blocks(ready.filter(is_query), QUERIES_PER_BLOCK, vectors.filter(is_query).count(), "query_block")
    asked = (asked.select("dim", F.col("ids").alias("query_ids"), F.col("data").alias("queries"),
                          F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block")))

    def run(batches):
        for batch in batches:
            for dim, ids, data, query_ids, queries in zip(*columns(batch, "dim", "ids", "data", "query_ids", "queries")):
                file = ApproximationFile(np.frombuffer(ids, np.int64), scaled(data, dim, scale))
                wanted = scaled(queries, dim, scale)
                numbers = np.frombuffer(query_ids, np.int64)
                for i in range(0, len(numbers), 256):
                    found = list(file.search(numbers[i:i + 256], wanted[i:i + 256], k))
                    yield pa.RecordBatch.from_pydict({
                        "query_id": np.repeat([q for q, _, _ in found], [len(x) for _, x, _ in found]).astype(np.int64),
                        "vec_id": np.concatenate([x for _, x, _ in found]).astype(np.int64),
                        "score": np.concatenate([np.clip(s, *LONGS) if s.dtype == object else s for _, _, s in found]).astype(np.int64)})

    found = asked.join(files, ["dim", "block"]).mapInArrow(run, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
