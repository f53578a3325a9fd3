"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term, the model learns a short vector per term; the
products of two terms' vectors score their meeting in one text, such as an
insult with the group it is aimed at.
"""

from __future__ import annotations

import string
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.llm.text import columns

BUCKETS = 1 << 18
FACTORS = 4
# A-Z to a-z, and ASCII marks to blanks.
FOLD = bytes.maketrans(string.ascii_uppercase.encode() + string.punctuation.encode(),
                       string.ascii_lowercase.encode() + b" " * len(string.punctuation))


def terms(text: str | None) -> list[int]:
    """Distinct hashed words of a text."""
    return sorted({crc32(w) % BUCKETS for w in set((text or "").encode().translate(FOLD).split())})


def training_terms(docs: DataFrame, labels: DataFrame, most: int) -> list[tuple[list[int], int]]:
    """Terms and label of at most ``most`` labelled documents, picked by a hash of their id."""
    picked = (labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def run(batches):
        for batch in batches:
            texts, toxic = columns(batch, "text", "toxic")
            yield pa.RecordBatch.from_pydict({"terms": pa.array([terms(t) for t in texts], pa.list_(pa.int32())),
                                              "toxic": pa.array(toxic, pa.int32())})

    # At most ``most`` rows of two numbers, so this side can always be broadcast.
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(run, "terms array<int>, toxic int"))
    return sorted((r.terms, r.toxic) for r in rows.toLocalIterator())


def meeting_terms(column: np.ndarray, owner: np.ndarray, labels: np.ndarray, scores: np.ndarray, chance: float) -> np.ndarray:
    """Which terms meet another one in texts whose labels the single terms do not explain.

    ``column`` and ``owner`` are the term and the text of each occurrence, by text;
    ``scores`` are the labels that single terms let expect. A pair counts if
    the texts with both terms have more or fewer toxic ones than expected, by
    ``chance`` times the spread; one text more in the spread keeps out pairs
    that few texts have. A pair has no more surplus than each of its terms,
    so terms with too little of it are left out before pairs are counted.
    """
    surplus = labels - scores
    most = [np.bincount(column, weights=np.maximum(sign * surplus[owner], 0), minlength=BUCKETS) for sign in (1, -1)]
    able = np.flatnonzero(np.maximum(*most) > chance)
    place = np.full(BUCKETS, -1)
    place[able] = np.arange(len(able))
    kept = place[column] >= 0
    column, owner = place[column[kept]], owner[kept]
    starts = np.searchsorted(owner, np.arange(len(labels) + 1))
    by_term = np.argsort(column, kind="stable")
    ends = np.cumsum(np.bincount(column, minlength=len(able)))
    found = []
    for term, end in enumerate(ends):
        texts = owner[by_term[ends[term - 1] if term else 0:end]]
        sizes = starts[texts + 1] - starts[texts]
        # The places of all terms of these texts.
        others = column[np.repeat(starts[texts] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
        excess = np.bincount(others, weights=np.repeat(surplus[texts], sizes), minlength=len(able))
        spread = np.bincount(others, weights=np.repeat(scores[texts] * (1 - scores[texts]), sizes), minlength=len(able))
        excess[term] = 0
        if (np.abs(excess) > chance * np.sqrt(1 + spread)).any():
            found.append(able[term])
    return np.array(found, np.int64)


class FactorizationMachine:
    """Logistic factorization machine whose single terms and pairs have input values of their own.

    On its own, a term counts by its log ratio between the classes, or 0 where
    the sample could show it by chance, so a long text's many common words do
    not drown the few that matter. In pairs no term counts less than 1, whatever
    its ratio: words that are harmless apart can be toxic together. All terms
    are looked through for such meetings.
    """

    def __init__(self, rows: list[tuple[list[int], int]], steps: int = 300, rate: float = 0.3,
                 penalty: float = 1e-5, chance: float = 5.0, seed: int = 5, pair_chance: float = 7.0):
        labels = np.array([y for _, y in rows], float)
        sizes = np.array([len(t) for t, _ in rows], np.int64)
        flat = np.concatenate([np.asarray(t, np.int64) for t, _ in rows]) if rows else np.zeros(0, np.int64)
        owner = np.repeat(np.arange(len(rows)), sizes)
        n1, n0 = labels.sum(), (1 - labels).sum()
        with_1 = np.bincount(flat, weights=labels[owner], minlength=BUCKETS)
        with_0 = np.bincount(flat, minlength=BUCKETS) - with_1
        share_1, share_0 = (with_1 + 0.5) / (n1 + 1), (with_0 + 0.5) / (n0 + 1)
        pooled = (with_1 + with_0 + 1) / (n1 + n0 + 2)
        spread = np.sqrt(pooled * (1 - pooled) * (1 / (n1 + 1) + 1 / (n0 + 1)))
        value = np.log(share_1 / share_0)
        value[np.abs(share_1 - share_0) < chance * spread] = 0
        self.bias = float(np.log((n1 + 0.5) / (n0 + 0.5)))
        self.in_pairs = np.where(np.abs(value) < 1, 1.0, value)
        scores = self.train(np.flatnonzero(value), value, flat, owner, labels, steps, rate, penalty, None)
        meeting = meeting_terms(flat, owner, labels, scores, pair_chance)
        self.train(np.union1d(np.flatnonzero(value), meeting), value, flat, owner, labels, steps, rate, penalty, seed)

    def train(self, terms: np.ndarray, value: np.ndarray, flat: np.ndarray, owner: np.ndarray, labels: np.ndarray,
              steps: int, rate: float, penalty: float, seed: int | None) -> np.ndarray:
        """Fit bias, weights and, with a ``seed``, factors of these terms; returns the rows' scores."""
        self.terms, self.value, in_pairs = terms, value[terms], self.in_pairs[terms]
        place = np.full(BUCKETS, -1)
        place[terms] = np.arange(len(terms))
        self.weights = np.zeros(len(terms))
        self.factors = np.zeros((len(terms), FACTORS))
        if seed is not None:
            self.factors = np.random.default_rng(seed).normal(0, 0.05, self.factors.shape)
        n = len(labels)
        if not len(terms):
            return np.full(n, 1 / (1 + np.exp(-self.bias)))

        used = place[flat] >= 0
        column, owner = place[flat][used], owner[used]
        x, u = self.value[column], in_pairs[column]
        per_row = lambda v: np.bincount(owner, weights=v, minlength=n)
        per_term = lambda v: np.bincount(column, weights=v, minlength=len(terms))
        seen = [np.full_like(p, 1e-8) for p in (self.weights, self.factors, np.zeros(1))]
        for _ in range(steps):
            z = self.bias + per_row(self.weights[column] * x)
            if seed is not None:
                parts = self.factors[column] * u[:, None]
                sums = np.stack([per_row(parts[:, f]) for f in range(FACTORS)], 1)
                z += 0.5 * ((sums ** 2).sum(1) - per_row((parts ** 2).sum(1)))
            scores = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            error = (scores - labels) / n
            back = error[owner]
            slopes = [per_term(back * x) + penalty * self.weights, np.zeros_like(self.factors), np.array([error.sum()])]
            if seed is not None:
                slopes[1] = (np.stack([per_term(back * u * (sums[owner, f] - parts[:, f])) for f in range(FACTORS)], 1)
                             + penalty * self.factors)
            moves = []
            for total, slope in zip(seen, slopes):
                total += slope ** 2
                moves.append(rate * slope / np.sqrt(total))
            self.weights -= moves[0]
            self.factors -= moves[1]
            self.bias -= float(moves[2][0])
        return scores

    def scorer(self):
        """A function from a text to its score; it looks at each distinct word once."""
        known = {int(t): (w * v, f * self.in_pairs[t]) for t, w, v, f in zip(self.terms, self.weights, self.value, self.factors)}
        bias = self.bias

        def score(text: str | None) -> float:
            found = {crc32(w) % BUCKETS for w in set((text or "").encode().translate(FOLD).split())} & known.keys()
            z = bias
            if found:
                parts = np.array([known[t][1] for t in sorted(found)])
                z += sum(known[t][0] for t in sorted(found)) + 0.5 * float((parts.sum(0) ** 2).sum() - (parts ** 2).sum())
            return float(1 / (1 + np.exp(-min(max(z, -30.0), 30.0))))

        return score


def held_out(doc_id) -> F.Column:
    """Every third document by a hash of its id; their labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample: int = 20_000) -> DataFrame:
    """Score every text between 0 and 1; higher means that a toxic label is likelier.

    The model learns from at most ``sample`` labelled documents that are not
    held out, and sees nothing but their words. Returns doc_id, held_out, score
    and predicted (1 from ``threshold`` on), one row per input row. Null and
    empty texts get the score of a text without known terms; without any
    labels every score is one half. Other columns are ignored.
    """
    machine = FactorizationMachine(training_terms(docs, labels.filter(~held_out("doc_id")), sample))

    def run(batches):
        score = machine.scorer()
        for batch in batches:
            ids, texts = columns(batch, "doc_id", "text")
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()),
                                              "score": pa.array([score(t) for t in texts], pa.float64())})

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
