"""Quality rules for documents: word statistics and how well a public vocabulary fits the text.

A tokeniser's fertility tells prose from junk without a model of the corpus:
symbol runs, encodings and broken text take many tokens for few characters or
fall back to single bytes, and copied phrases use few different tokens. How
many characters and how much entropy prose has differs between languages, and
entropy grows with length, so those limits are learned from labelled documents.
"""

from __future__ import annotations

from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from joinery.llm.tables import stored
from joinery.llm.text import WordTokens, bounds, columns, slices, utf8
from joinery.llm.toxicity import held_out
from joinery.operators.ranges import number_rows
from joinery.session import checkpoint

# Outer bounds for texts of any length, and all there is for languages without labelled documents.
# Accepted (least, most) per language, None for all others: characters per token,
# share of tokens that are single bytes, and bits of entropy of the token counts.
LATIN = {"chars_per_token": (1.5, 12.0), "byte_share": (0.0, 0.10), "entropy": (5.0, 15.0)}
OTHER = {"chars_per_token": (0.3, 12.0), "byte_share": (0.0, 0.60), "entropy": (4.0, 15.0)}
BANDS: dict[str | None, dict[str, tuple[float, float]]] = {"en": LATIN, "de": LATIN, "fr": LATIN, "es": LATIN, None: OTHER}
SYMBOLS = b"#*$%&|<>"
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, chars_per_token double, byte_share double, entropy double, kept boolean")
RESULT = [c.split()[0] for c in SCHEMA.split(", ")]
SLICE = 1_000_000


class Limits(NamedTuple):
    """What good documents of a language reach: characters per token, and entropy as a parabola over log2 of the tokens."""

    chars_per_token: float
    entropy: tuple[float, ...]
    shortest: float
    longest: float

    def reached(self) -> Column:
        """Whether a document reaches them; beyond the lengths learned from, the entropy for the nearest one counts."""
        a, b, c = self.entropy
        x = F.log2(F.least(F.greatest("n_tokens", F.lit(self.shortest)), F.lit(self.longest)))
        return (F.col("chars_per_token") >= self.chars_per_token) & (F.col("entropy") >= (a * x + b) * x + c)


def quantiles(rows: DataFrame, value: str, share: float) -> dict[str | None, float]:
    """Per language, the exact value below which this share of ``rows`` lies, between neighbours in proportion."""
    placed = number_rows(rows.select("lang", "doc_id", value), ["lang", value, "doc_id"], "place")
    groups = placed.groupBy("lang").agg(F.min("place").alias("first"), ((F.count("*") - 1) * F.lit(share)).alias("at"))
    groups = groups.withColumnRenamed("lang", "_lang")
    # One row per language on this side, and two at most per language in the result.
    near = (placed.join(F.broadcast(groups), F.col("lang").eqNullSafe(F.col("_lang")))
            .withColumn("off", F.col("place") - F.col("first") - F.floor("at")).filter("off in (0, 1)"))
    found = near.groupBy("lang").agg(F.min(value).alias("low"), F.max(value).alias("high"), F.first("at").alias("at"))
    return {r["lang"]: r["low"] + r["at"] % 1 * (r["high"] - r["low"]) for r in found.collect()}


def fit_limits(good: DataFrame, loss: float, least: int) -> dict[str | None, Limits]:
    """Limits that each leave out a share ``loss`` of a language's rows, for languages of at least ``least``.

    ``good`` has doc_id, lang, n_tokens, chars_per_token and entropy. The parabola is the
    least-squares one, which follows from sums over all rows.
    """
    length = F.log2("n_tokens")
    x = length - 9  # sums around 512 tokens lose fewer digits

    def total(value):
        return F.sum(value.cast("decimal(28, 12)")).cast("double")  # the same in any order of rows

    sums = (good.groupBy("lang").agg(F.count("*").alias("n"), F.min("n_tokens").alias("shortest"), F.max("n_tokens").alias("longest"),
                                     F.array(*[total(F.pow(x, F.lit(i))) for i in range(5)]).alias("powers"),
                                     F.array(*[total(F.pow(x, F.lit(i)) * F.col("entropy")) for i in range(3)]).alias("products"))
            .filter(F.col("n") >= least).collect())
    if not sums:
        return {}
    curves = {}
    for r in sums:
        matrix = [[r["powers"][i + j] for j in range(3)] for i in range(3)]
        c, b, a = np.linalg.lstsq(np.array(matrix), np.array(r["products"]), rcond=None)[0].tolist()
        curves[r["lang"]] = a, b - 18 * a, c - 9 * b + 81 * a
    curve = good.sparkSession.createDataFrame([(k, *c) for k, c in curves.items()], "_lang string, a double, b double, c double")
    above = (good.join(F.broadcast(curve), F.col("lang").eqNullSafe(F.col("_lang")))
             .withColumn("above", F.col("entropy") - (F.col("a") * length * length + F.col("b") * length + F.col("c"))))
    lowest, per_token = quantiles(above, "above", loss), quantiles(above, "chars_per_token", loss)
    return {r["lang"]: Limits(per_token[r["lang"]], (*curves[r["lang"]][:2], curves[r["lang"]][2] + lowest[r["lang"]]),
                              r["shortest"], r["longest"]) for r in sums}


def repeated_words(numbers: np.ndarray) -> int:
    """Words that lie in a three-word window found more than once; equal words have equal numbers."""
    windows = numbers[:-2] << 42 | numbers[1:-1] << 21 | numbers[2:]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    covered = np.zeros(len(numbers), bool)
    starts = np.flatnonzero(np.isin(windows, again))
    for i in range(3):
        covered[starts + i] = True
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if not x.isspace() and x]
    return len(lines) - len(set(lines))


def fertility(ids: np.ndarray, chars: int, is_byte: np.ndarray) -> tuple[float, float, float]:
    """Characters per token, share of byte tokens, and bits of entropy of the token counts."""
    n = len(ids)
    if not n:
        return 0.0, 0.0, 0.0
    counts = np.bincount(ids)
    counts = counts[counts > 0]
    entropy = np.log2(n) - float(counts @ np.log2(counts)) / n
    return chars / n, float(is_byte[ids].mean()), max(0.0, entropy)


def assessor(vocabulary: str, min_words: int, max_repeat_pct: int, bands: dict[str | None, dict[str, tuple[float, float]]]):
    """A function that makes, in each task, one from a batch of documents to their statistics."""
    with open(vocabulary, "rb") as f:
        model = f.read()

    def prepare():
        import sentencepiece
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        is_byte = np.array([pieces.is_byte(i) for i in range(pieces.vocab_size())])

        def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            found = pieces.encode([w.decode() for w in words], num_threads=1)
            counts = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter(chain.from_iterable(found), np.int64, counts.sum()), counts

        store = WordTokens(encode)

        def assess(batch: pa.RecordBatch) -> pa.RecordBatch:
            doc_ids, langs = columns(batch, "doc_id", "lang")
            raw = utf8(batch, "text")
            out = []
            for lo, hi in slices(raw, SLICE):
                rows = [t.split() for t in raw[lo:hi]]  # bytes are cut at ASCII white space only
                numbers = store.numbers(rows)
                tokens, ends = store.tokens(numbers), bounds(rows)
                token_ends = bounds(rows, store.counts[numbers])
                for i, (doc_id, text, words, lang) in enumerate(zip(doc_ids[lo:hi], raw[lo:hi], rows, langs[lo:hi])):
                    chars = len(b"".join(words).decode())
                    repeats = repeated_words(numbers[ends[i]:ends[i + 1]])
                    failed = len(words) < min_words or 100 * repeats > max_repeat_pct * len(words)
                    ids = tokens[token_ends[i]:token_ends[i + 1]]
                    fit = dict(zip(("chars_per_token", "byte_share", "entropy"), fertility(ids, chars, is_byte)))
                    band = bands.get(lang, bands[None])
                    kept = not failed and all(a <= fit[k] <= b for k, (a, b) in band.items())
                    out.append((doc_id, len(words), chars, len(text) - len(text.translate(None, SYMBOLS)),
                                repeated_lines(text), repeats, failed, *fit.values(), kept, len(ids), lang))
            types = [pa.int64()] * 6 + [pa.bool_()] + [pa.float64()] * 3 + [pa.bool_(), pa.int64(), pa.string()]
            cells = zip(*out) if out else [[]] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cells, types)], [*RESULT, "n_tokens", "lang"])

        return assess

    return prepare


def assess(docs: DataFrame, vocabulary: str, min_words: int = 50, max_repeat_pct: int = 50,
           bands: dict[str | None, dict[str, tuple[float, float]]] = BANDS, whole: bool = False) -> DataFrame:
    """The columns of ``judge`` by fixed rules alone, with n_tokens and lang, and if ``whole`` the document's row as ``doc``."""
    prepare = assessor(vocabulary, min_words, max_repeat_pct, bands)
    schema = StructType.fromDDL(f"{SCHEMA}, n_tokens long, lang string")
    if whole:
        schema = StructType([*schema, StructField("doc", docs.schema)])
    else:
        docs = docs.select("doc_id", "text", "lang")

    def run(batches):
        measure = prepare()
        for batch in batches:
            found = measure(batch)
            yield found if not whole else pa.RecordBatch.from_arrays([*found.columns, batch.to_struct_array()], [*found.schema.names, "doc"])

    return docs.mapInArrow(run, schema)


def limits_from(assessed: DataFrame, labels: DataFrame, loss: float = 0.0025, least: int = 50) -> dict[str | None, Limits]:
    """``learn_limits`` for documents that ``assess`` has measured. No text is read again or moved."""
    picked = (labels.filter("doc_id is not null and quality is not null").filter(~held_out("doc_id"))
              .groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality = 1").select("doc_id"))
    values = F.struct("lang", "n_tokens", "chars_per_token", "entropy")
    good = (assessed.filter("not base_failed").join(picked, "doc_id")
            .groupBy("doc_id").agg(F.min(values).alias("x")).select("doc_id", "x.*"))
    return fit_limits(checkpoint(good), loss, least)


def learn_limits(docs: DataFrame, labels: DataFrame, vocabulary: str, min_words: int = 50, max_repeat_pct: int = 50,
                 loss: float = 0.0025, least: int = 50) -> dict[str | None, Limits]:
    """Limits per language from all documents labelled good (``quality`` 1 in ``labels``).

    Held-out ones and those that fail the base rules are not learned from. Each limit
    leaves out a share ``loss`` of them. Languages with fewer than ``least``
    such documents get no limits.
    """
    return limits_from(assess(docs, vocabulary, min_words, max_repeat_pct), labels, loss, least)


def within(assessed: DataFrame, limits: dict[str | None, Limits] | None) -> DataFrame:
    """``assessed`` with ``kept`` false also for documents that miss their language's limits."""
    missed = F.lit(False)
    for lang, limit in (limits or {}).items():
        missed = missed | (F.col("lang").eqNullSafe(F.lit(lang)) & ~limit.reached())
    return assessed.withColumn("kept", F.col("kept") & ~missed)


def judge(docs: DataFrame, vocabulary: str, min_words: int = 50, max_repeat_pct: int = 50,
          bands: dict[str | None, dict[str, tuple[float, float]]] = BANDS,
          limits: dict[str | None, Limits] | None = None) -> DataFrame:
    """Statistics and verdict of every document.

    ``vocabulary`` is a sentencepiece model with byte fallback. A document
    fails the base rules with fewer than ``min_words`` words or more than
    ``max_repeat_pct`` percent of its words in repeated three-word windows. It
    is kept if it passes them, its fertility lies in its language's bands, and
    it reaches its language's ``limits``, which ``learn_limits`` gives.

    One row per input row. Null and empty texts have no words and fail; a null
    or unknown language takes the bands under None. Other columns are ignored.
    """
    return within(assess(docs, vocabulary, min_words, max_repeat_pct, bands), limits).select(RESULT)


def judge_by_labels(docs: DataFrame, labels: DataFrame, vocabulary: str) -> DataFrame:
    """``judge`` with the limits that ``learn_limits`` finds, in one pass over the texts."""
    assessed = stored(assess(docs, vocabulary))
    return within(assessed, limits_from(assessed, labels)).select(RESULT)


def keep_good(docs: DataFrame, vocabulary: str, min_words: int = 50, max_repeat_pct: int = 50,
              bands: dict[str | None, dict[str, tuple[float, float]]] = BANDS,
              limits: dict[str | None, Limits] | None = None) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""
    return within(assess(docs, vocabulary, min_words, max_repeat_pct, bands, whole=True), limits).filter("kept").select("doc.*")


def keep_good_by_labels(docs: DataFrame, labels: DataFrame, vocabulary: str) -> DataFrame:
    """The documents that ``judge_by_labels`` keeps, with all their columns."""
    assessed = stored(assess(docs, vocabulary, whole=True).filter("not base_failed"))
    return within(assessed, limits_from(assessed, labels)).filter("kept").select("doc.*")
