"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens, and the distinct pre-tokens of a batch are
merged together: they lie end to end in one ragged array of symbols, and each
round applies every pre-token's lowest-ranked pair at all its places at once.
What is left when no pair has a rank are the tokens.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.llm.text import WordTokens, bounds, columns, slices

# Unicode white space, as the pre-token pattern of the vocabulary means it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the blank before it, or a run of white space: no pre-token crosses these.
CHUNK = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
PRE_TOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
NO_RANK = np.iinfo(np.int64).max


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


def pre_tokens(chunk: str) -> list[str]:
    """The pre-tokens of one chunk; most are a word of letters, with a mark behind it or not."""
    word = chunk[1:] if chunk[0] == " " else chunk
    if word.isalpha():
        return [chunk]
    if chunk[-1] in ".,;:!?" and word[:-1].isalpha():
        return [chunk[:-1], chunk[-1]]
    return PRE_TOKEN.findall(chunk)


class PairRanks:
    """The merge list of a byte-level BPE vocabulary as sorted arrays."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.byte_ids = np.array([vocab[s] for s in byte_symbols()], np.int64)
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        left, right = np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256)
        self.byte_pairs = self.rank(left, right)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.ranks[at], NO_RANK)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge all words in step: their token ids end to end, and the number of tokens of each."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        symbols = self.byte_ids[text]
        ranks = np.full(len(text), NO_RANK)
        ranks[:-1] = self.byte_pairs[text[:-1] << 8 | text[1:]]
        ids = np.flatnonzero(lengths)
        counts, lengths = lengths, lengths[ids]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            starts = np.cumsum(lengths) - lengths
            ranks[starts + lengths - 1] = NO_RANK
            best = np.minimum.reduceat(ranks, starts)
            going = best != NO_RANK
            if not going.all():
                mine = np.repeat(going, lengths)
                done.append((ids[~going], symbols[~mine]))
                symbols, ranks, ids, best, lengths = (
                    symbols[mine], ranks[mine], ids[going], best[going], lengths[going])
                if not len(ids):
                    break
                starts = np.cumsum(lengths) - lengths
            join = np.flatnonzero(ranks == np.repeat(best, lengths))
            # In a run such as "aaaa" every pair has the best rank; take every second one.
            place = np.arange(len(join))
            fresh = np.append(True, np.diff(join) != 1)
            join = join[(place - np.maximum.accumulate(np.where(fresh, place, 0))) % 2 == 0]
            symbols[join] = self.merged[ranks[join]]
            stay = np.ones(len(symbols), bool)
            stay[join + 1] = False
            lengths = np.add.reduceat(stay, starts, dtype=np.int64)
            counts[ids] = lengths
            symbols, ranks = symbols[stay], ranks[stay]
            changed = join - np.arange(len(join))
            changed = np.concatenate([changed, changed[changed > 0] - 1])
            changed = changed[changed < len(symbols) - 1]
            ranks[changed] = self.rank(symbols[changed], symbols[changed + 1])
        starts = np.cumsum(counts) - counts
        flat = np.empty(counts.sum(), np.int64)
        for done_ids, done_symbols in done:
            sizes = counts[done_ids]
            shift = starts[done_ids] - (np.cumsum(sizes) - sizes)
            flat[np.repeat(shift, sizes) + np.arange(len(done_symbols))] = done_symbols
        return flat, counts

    def encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all chunks end to end, and the number of tokens of each."""
        parts = [pre_tokens(c) for c in chunks]
        flat, counts = self.merge([p.encode() for ps in parts for p in ps])
        return flat, np.add.reduceat(counts, bounds(parts)[:-1])


def chunker(special: list[str]):
    """A function that cuts a text into chunks no token crosses; special strings stay whole."""
    if not special:
        return CHUNK.findall
    known = set(special)
    cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")

    def chunks(text: str) -> list[str]:
        if not any(s in text for s in special):
            return CHUNK.findall(text)
        return [c for part in cut.split(text) for c in ([part] if part in known else CHUNK.findall(part))]

    return chunks


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every text under the byte-level vocabulary file ``vocabulary``.

    Returns doc_id, n_bytes, n_tokens and over_limit (more than ``limit``
    tokens), one row per input row. A null text counts as empty: no bytes, no
    tokens. Special strings inside a text are one token each. Other columns of
    ``docs`` are ignored.
    """
    with open(vocabulary, encoding="utf-8") as f:
        definition = f.read()

    def run(batches):
        ranks = PairRanks(definition)
        store, chunks = WordTokens(ranks.encode, ranks.special), chunker(list(ranks.special))
        for batch in batches:
            ids, texts = columns(batch, "doc_id", "text")
            texts = [t or "" for t in texts]
            for lo, hi in slices(texts):
                rows = [chunks(t) for t in texts[lo:hi]]
                numbers = store.numbers(rows)
                ends = bounds(rows, store.counts[numbers])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(ids[lo:hi], pa.int64()),
                    "n_bytes": pa.array([len(t.encode()) for t in texts[lo:hi]], pa.int64()),
                    "n_tokens": pa.array(np.diff(ends), pa.int64())})

    counted = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
