"""Packing of tokenised documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import math
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.llm.text import WordTokens, bounds, columns, slices
from joinery.llm.tokens import PairRanks, chunker

PIECES_PER_GROUP = 20_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Token ids of each text and ``end_id`` after them, cut where longer than ``capacity``.

    A long document's first piece takes the remainder, all others are full.
    """
    with open(vocabulary, encoding="utf-8") as f:
        definition = f.read()

    def run(batches):
        ranks = PairRanks(definition)
        store, chunks = WordTokens(ranks.encode, ranks.special), chunker(list(ranks.special))
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            doc_ids, texts = columns(batch, "doc_id", "text")
            texts = [t or "" for t in texts]
            for lo, hi in slices(texts):
                rows = [chunks(t) for t in texts[lo:hi]]
                numbers = store.numbers(rows)
                data = store.tokens(numbers).astype("<u4").tobytes()
                ends = bounds(rows, store.counts[numbers])
                out = []
                for doc_id, first, last in zip(doc_ids[lo:hi], ends, ends[1:]):
                    ids = data[4 * first:4 * last] + end
                    size = len(ids) // 4
                    begins = range(-(-size % capacity), size, capacity)
                    for i, begin in enumerate(begins):
                        a, b = max(begin, 0), begin + capacity
                        out.append((doc_id, i, a, b - a, crc32(ids[4 * a:4 * b])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(run, PIECE_SCHEMA)


def fill(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin number and place in the bin of each piece; ``lengths`` descend.

    Pieces above a third of the capacity go first, two to a bin at most: the
    longest one left takes the longest other that fits beside it. The rest go
    one by one to the bin with the smallest gap that holds them. Sizes and
    gaps are looked up as bits of an integer.
    """
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    n_bins = sum(3 * x > capacity for x in lengths)
    waiting: dict[int, list[int]] = {}
    for i in range(n_bins - 1, -1, -1):
        waiting.setdefault(lengths[i], []).append(i)
    sizes = sum(1 << s for s in waiting)

    def take(most: int) -> int | None:
        nonlocal sizes
        size = (sizes & ((2 << most) - 1)).bit_length() - 1
        if size < 0:
            return None
        i = waiting[size].pop()
        if not waiting[size]:
            sizes ^= 1 << size
        return i

    gaps: dict[int, list[int]] = {}
    open_gaps = n = 0

    def leave(bin_id: int, gap: int) -> None:
        nonlocal open_gaps
        if gap:
            gaps.setdefault(gap, []).append(bin_id)
            open_gaps |= 1 << gap

    while (first := take(capacity)) is not None:
        bins[first], gap = n, capacity - lengths[first]
        if (second := take(gap)) is not None:
            bins[second], offsets[second] = n, lengths[first]
            gap -= lengths[second]
        leave(n, gap)
        n += 1
    for i in range(n_bins, len(lengths)):
        size = lengths[i]
        fitting = open_gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            bin_id = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps ^= 1 << gap
        else:
            gap, bin_id, n = capacity, n, n + 1
        bins[i], offsets[i] = bin_id, capacity - gap
        leave(bin_id, gap - size)
    return bins, offsets


def pack(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns per piece: doc_id, piece, start, length, ids_crc32 (over unsigned
    little-endian 32-bit ids), sequence_id and offset. Documents are cut only
    when longer than a sequence. A null or empty text is its end id alone;
    repeated rows are packed once each; other columns are ignored.

    Pieces are dealt by hash into groups of about ``PIECES_PER_GROUP``
    documents that are packed on their own, so a group's size does not depend
    on the corpus; each can leave one sequence partly empty.
    """
    groups = max(1, math.ceil(docs.count() / PIECES_PER_GROUP))

    def place(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "piece", "ids_crc32"],
                                    ascending=[False, True, True, True])
        bins, offsets = fill(pieces["length"].tolist(), capacity)
        return pieces.assign(sequence_id=(int(key[0]) << 32) + np.array(bins, np.int64),
                             offset=np.array(offsets, np.int64)).drop(columns="pack_group")

    pieces = token_pieces(docs, vocabulary, capacity, end_id)
    dealt = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return (pieces.withColumn("pack_group", dealt).groupBy("pack_group")
            .applyInPandas(place, PIECE_SCHEMA + ", sequence_id long, offset long"))
