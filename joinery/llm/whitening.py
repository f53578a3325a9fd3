"""Whitening of embeddings: directions of greatest variance, each scaled to variance 1.

The covariance matrix is never formed. Blocks of centred rows are reduced to one
triangular factor R by QR, R is brought to bidiagonal form by reflections, the
qd algorithm finds its singular values to high relative accuracy, and twisted
factorisations give the direction of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.llm.tables import stored

EPS = np.finfo(float).eps
FACTORS_PER_TASK = 64
LARGEST_LONG = 2.0 ** 63


def reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """(v, a) so that reflecting x at v gives (a, 0, ..., 0); v is a unit vector, or 0 where nothing is to do."""
    norm = np.linalg.norm(x)
    if not norm:
        return np.zeros_like(x), 0.0
    v, a = x / norm, -np.copysign(norm, x[0])
    v[0] -= a / norm
    return v / np.linalg.norm(v), a


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, V) of the bidiagonal B = U' r V, by Householder reflections."""
    r, n = r.copy(), len(r)
    v_all, diagonal, above = np.eye(n), np.zeros(n), np.zeros(max(n - 1, 0))
    for k in range(n):
        v, diagonal[k] = reflector(r[k:, k])
        r[k:, k:] -= 2 * np.outer(v, v @ r[k:, k:])
        if k + 1 < n:
            v, above[k] = reflector(r[k, k + 1:])
            r[k:, k + 1:] -= 2 * np.outer(r[k:, k + 1:] @ v, v)
            v_all[:, k + 1:] -= 2 * np.outer(v_all[:, k + 1:] @ v, v)
    return diagonal, above, v_all


def qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One differential qd transform with a shift; the last result holds the quantities that must stay positive."""
    n = len(q)
    new_q, new_e, d = np.empty(n), np.empty(n - 1), np.empty(n)
    d[0] = q[0] - shift
    for i in range(n - 1):
        new_q[i] = d[i] + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i] = e[i] * ratio
        d[i + 1] = d[i] * ratio - shift
        if d[i + 1] < 0 or not np.isfinite(d[i + 1]):
            d[i + 2:] = 0
            break
    new_q[n - 1] = d[n - 1]
    return new_q, new_e, d


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling, by the shifted differential qd algorithm."""
    found, blocks = [], [(diagonal ** 2, above ** 2, 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        while len(q):
            small = np.flatnonzero(e <= EPS ** 2 * (shifted + np.minimum(q[:-1], q[1:])))
            if len(small):
                # The matrix falls into two; go on with the lower part.
                at = small[-1] + 1
                blocks.append((q[:at], e[:at - 1], shifted))
                q, e = q[at:], e[at:]
                continue
            if len(q) == 1:
                found.append(q[0] + shifted)
                break
            if 1.5 * q[0] < q[-1]:
                q, e = q[::-1], e[::-1]
            # The smaller eigenvalue of the last two rows is close to the least of all, seldom below it.
            a, b, c = q[-2] + e[-1], q[-1], q[-1] * e[-1]
            half = (a + b) / 2
            root = half + np.sqrt(max((a - b) ** 2 / 4 + c, 0.0))
            shift = min(q[-2] * q[-1] / root if root else 0.0, q.min())
            while True:
                new_q, new_e, d = qd_step(q, e, shift)
                if d.min() >= 0:
                    break
                # Where only the last quantity is negative, it tells how much too large the shift was.
                late = shift + d[-1] if d[:-1].min() >= 0 else 0.0
                shift = late * (1 - 4 * EPS) if 0 < late < shift * (1 - 1e-3) else shift / 4 if shift > EPS * q.min() else 0.0
            q, e, shifted = new_q, new_e, shifted + shift
    return np.sort(np.maximum(found, 0))[::-1]


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, squared: np.ndarray) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix for these squared singular values (falling), as columns.

    For each value, the matrix B'B less the value is factored from both ends.
    Where the two factorisations meet with the least remainder, a vector is
    read off without solving anything. Vectors of close values are made
    orthogonal; one that adds nothing new is read off at the next best place.
    """
    n, k = len(diagonal), len(squared)
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    tiny = EPS ** 2 * scale ** 2 + np.finfo(float).tiny
    a = np.where(np.abs(diagonal) < EPS ** 2 * scale, EPS ** 2 * scale, diagonal)
    d, low = a ** 2, above / a[:-1]
    down, up = np.zeros((n, k)), np.zeros((n, k))
    s, p = np.empty((n, k)), np.empty((n, k))
    s[0] = -squared
    for i in range(n - 1):
        pivot = d[i] + s[i]
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        down[i] = d[i] * low[i] / pivot
        s[i + 1] = down[i] * low[i] * s[i] - squared
    p[-1] = d[-1] - squared
    for i in range(n - 2, -1, -1):
        own = d[i] * low[i] ** 2
        rest = np.where(np.abs(own + p[i + 1]) < tiny, -tiny - own, p[i + 1])
        up[i] = low[i] * d[i] / (own + rest)
        p[i] = rest * (d[i] / (own + rest)) - squared
    remainder = np.abs(s + p + squared)
    out = np.zeros((n, k))
    for j in range(k):
        close = np.flatnonzero(squared[:j] - squared[j] <= 1e-3 * squared[:j])
        best, most = None, -1.0
        for r in np.argsort(remainder[:, j], kind="stable"):
            z = np.zeros(n)
            z[r] = 1
            for i in range(r - 1, -1, -1):
                z[i] = -down[i, j] * z[i + 1]
            for i in range(r, n - 1):
                z[i + 1] = -up[i, j] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= out[:, close] @ (out[:, close].T @ z)
            left = np.linalg.norm(z)
            if left > most:
                best, most = z / left if left else z, left
            if left > 0.1:
                break
        out[:, j] = best
    return out


def principal_directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(all squared singular values of r, right singular vectors of the ``most`` greatest that aren't numerically 0)."""
    diagonal, above, v = bidiagonalise(r)
    squared = squared_singular_values(diagonal, above)
    kept = squared[:most][squared[:most] > (len(r) * EPS) ** 2 * squared[0]]
    return squared, v @ twisted_vectors(diagonal, above, kept) if len(kept) else v[:, :0]


def rows_by_size(batch: pa.RecordBatch, scale: int):
    """(row numbers, matrix) for each length of vector in a batch, entries as floor(scale * x)."""
    vectors = batch.column(batch.schema.get_field_index("embedding"))
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    ends, flat = np.cumsum(sizes), vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, np.floor(scale * flat[(ends[rows] - size)[:, None] + np.arange(size)])


def totals(vectors: DataFrame, part_totals) -> dict[int, np.ndarray]:
    """Sums over all partitions of the arrays that ``part_totals(batches)`` gives per vector length."""
    def run(batches):
        for size, values in part_totals(batches).items():
            yield pa.RecordBatch.from_pydict({"size": np.full(len(values), size, np.int64), "place": np.arange(len(values)),
                                              "value": values})

    rows = (vectors.mapInArrow(run, "size long, place long, value double").groupBy("size", "place")
            .agg(F.sum("value").alias("value")).groupBy("size")
            .agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("values")).collect())
    return {r["size"]: np.array([v["value"] for v in r["values"]]) for r in rows}


def triangular_factors(vectors: DataFrame, sums: dict[int, np.ndarray], counts: dict[int, float], scale: int) -> dict[int, np.ndarray]:
    """R of the centred rows, per vector length: QR by batch, then of stacked factors until one is left."""
    def reduce_rows(batches):
        factors = {}
        for batch in batches:
            for _, x in rows_by_size(batch, scale):
                size = x.shape[1]
                x = (counts[size] * x - sums[size]) / counts[size]
                factors[size] = np.linalg.qr(np.concatenate([factors.get(size, x[:0]), x]), "r")
        for size, r in factors.items():
            yield pa.RecordBatch.from_pydict({"size": [size], "r": [r.tobytes()]})

    def merge(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        size, r = int(key[0]), np.empty((0, int(key[0])))
        for data in part["r"]:
            r = np.linalg.qr(np.concatenate([r, np.frombuffer(data).reshape(-1, size)]), "r")
        return pd.DataFrame({"size": [size], "part": [int(key[1]) // FACTORS_PER_TASK], "r": [r.tobytes()]})

    factors = stored(vectors.mapInArrow(reduce_rows, "size long, r binary")
                     .withColumn("part", F.floor(F.spark_partition_id() / FACTORS_PER_TASK).cast("long")))
    while factors.agg(F.max("part")).first()[0]:
        factors = stored(factors.groupBy("size", "part").applyInPandas(merge, "size long, part long, r binary"))
    last = factors.groupBy("size", "part").applyInPandas(merge, "size long, part long, r binary")
    out = {}
    for row in last.collect():
        r = np.frombuffer(row["r"]).reshape(-1, row["size"])
        out[row["size"]] = np.concatenate([r, np.zeros((row["size"] - len(r), row["size"]))])
    return out


def whiten(vectors: DataFrame, most: int = 32, scale: int = 64) -> DataFrame:
    """Every vector along the ``most`` directions of greatest variance, each scaled to variance 1.

    Entries count as floor(scale * x). Returns, for each vector and component
    (from 1, by falling variance): vec_id, component, n (vectors in all), deviation
    (n squared times the vector's squared distance from the mean, exact; null where it
    exceeds a long), whitened, explained (the component's share of all variance)
    and identity_error (how far the covariance of all whitened values is from
    the identity). Directions without variance give no rows, so a single vector, or
    equal ones, give none.

    Vectors that are null, empty, or hold null or non-finite entries take no part.
    Rows count as often as they occur, with or without a vec_id; vectors of
    different length are whitened apart. Other columns are ignored. Only sums and one
    triangular matrix per vector length reach the driver.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.select("vec_id", "embedding").filter(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))

    def sum_rows(batches):
        out = {}
        for batch in batches:
            for _, x in rows_by_size(batch, scale):
                out[x.shape[1]] = out.get(x.shape[1], 0) + np.append(x.sum(0), len(x))
        return out

    sums = totals(vectors, sum_rows)
    counts = {size: s[-1] for size, s in sums.items()}
    sums = {size: s[:-1] for size, s in sums.items()}
    models = {}
    for size, r in triangular_factors(vectors, sums, counts, scale).items():
        squared, directions = principal_directions(r, most)
        variance = squared / counts[size]
        k = directions.shape[1]
        models[size] = directions / np.sqrt(variance[:k]), variance[:k] / max(variance.sum(), np.finfo(float).tiny)

    def project(x: np.ndarray) -> np.ndarray:
        size = x.shape[1]
        return (counts[size] * x - sums[size]) / counts[size] @ models[size][0]

    def sum_products(batches):
        out = {}
        for batch in batches:
            for _, x in rows_by_size(batch, scale):
                w = project(x)
                out[x.shape[1]] = out.get(x.shape[1], 0) + np.concatenate([w.sum(0), (w.T @ w).ravel()])
        return out

    errors = dict.fromkeys(models, 0.0)
    for size, s in totals(vectors, sum_products).items():
        k = models[size][0].shape[1]
        mean = s[:k] / counts[size]
        errors[size] = np.abs(s[k:].reshape(k, k) / counts[size] - np.outer(mean, mean) - np.eye(k)).max(initial=0)

    def run(batches):
        for batch in batches:
            for rows, x in rows_by_size(batch, scale):
                size, w = x.shape[1], project(x)
                away = counts[size] * x - sums[size]
                fits = (away ** 2).sum(1) < LARGEST_LONG * (1 - 1e-9)
                deviation = (np.where(fits[:, None], away, 0).astype(np.int64) ** 2).sum(1)
                k = w.shape[1]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.repeat(rows, k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(w.size, int(counts[size]))), pa.array(np.repeat(deviation, k), mask=np.repeat(~fits, k)),
                    pa.array(w.ravel()), pa.array(np.tile(models[size][1], len(x))), pa.array(np.full(w.size, errors[size]))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.withColumn("vec_id", F.col("vec_id").cast("long")).mapInArrow(
        run, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
