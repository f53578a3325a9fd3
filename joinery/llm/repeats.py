"""Exact removal of long strings that already occur earlier in the corpus.

Every window of ``length`` bytes is named by the smallest hash among its
shorter grams, so equal windows meet under one name wherever they lie. Runs
of windows of one name are compared as wholes first. Only where the text
around a name differs are the runs' texts collected and put in suffix order,
and intervals of equal prefixes are grown on their Burrows-Wheeler transform
up to the window's length.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from joinery.llm.neardup import mix
from joinery.llm.tables import packed, stored, unpack
from joinery.llm.text import columns, slices

GRAM = 32
BLOCK_BYTES = 1 << 17
SORTED_BYTES = 1 << 19
RUNS_PER_PIECE = 8192
U64 = np.uint64
STEP = U64(0x9E3779B97F4A7C15)
BACK = U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
FACTORS = np.random.default_rng(3).integers(1, 1 << 62, 64, U64) * U64(2) + U64(1)


def words_at(data: bytes) -> np.ndarray:
    """The eight bytes from each position on as one number; zeros follow the end."""
    n = len(data)
    padded = data + bytes(16)
    out = np.empty(n + 8 - n % 8, U64)
    for i in range(8):
        out[i::8] = np.frombuffer(padded, "<u8", len(out) // 8, i)
    return out[:n]


def window_runs(data: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one name in texts that lie end to end.

    Returns for each run its name, a hash of all its text, its first window's
    position, and its number of windows.
    """
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (U64, U64, np.int64, np.int64))
    words = words_at(data)
    n = len(data) - GRAM + 1
    grams = words[:n] * FACTORS[0]
    for i in range(1, GRAM // 8):
        grams += words[8 * i:8 * i + n] * FACTORS[i]
    grams ^= grams >> U64(32)
    grams *= STEP
    grams ^= grams >> U64(29)

    names, width, reach = grams, 1, length - GRAM + 1
    while 2 * width <= reach:
        names = np.minimum(names[:-width], names[width:])
        width *= 2
    if width < reach:
        names = np.minimum(names[:width - reach], names[reach - width:])

    begins = np.append(0, ends[:-1])
    cut = np.empty(len(names), bool)
    cut[0] = True
    # A name may occur again within its run; then the run ends with the gram that gave the name.
    cut[1:] = (names[1:] != names[:-1]) | (grams[:len(names) - 1] == names[:-1])
    cut[begins[begins < len(names)]] = True
    starts = np.flatnonzero(cut)
    last = ends[np.searchsorted(ends, starts, "right")] - length + 1
    counts = np.minimum(np.append(starts[1:], len(names)), last) - starts
    starts, counts = starts[counts > 0], counts[counts > 0]

    # The grams of a run as a polynomial, shifted to begin at power 0.
    powers = np.full(len(grams), STEP)
    powers[0] = 1
    sums = np.append(U64(0), np.cumsum(grams * np.multiply.accumulate(powers)))
    powers[1:] = BACK
    content = (sums[starts + counts + length - GRAM] - sums[starts]) * np.multiply.accumulate(powers)[starts]
    return names[starts], mix(content + counts.astype(U64)), starts, counts


def first_places(doc: np.ndarray, start: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Whether each row has another place than the first row of its group; ``new`` marks first rows."""
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return (doc != doc[first]) | (start != start[first])


def named_runs(docs: DataFrame, length: int) -> DataFrame:
    """All window runs of all texts; those that repeat an earlier one of the same slice are marked known.

    Known ones get a name of their own, so copies in great number spread out.
    """
    def run(batches):
        for batch in batches:
            ids, texts = columns(batch, "doc_id", "text")
            rows = sorted(((i, t.encode()) for i, t in zip(ids, texts) if i is not None and t), key=lambda r: r[0])
            for lo, hi in slices([t for _, t in rows]):
                found = []
                for a, b in slices([t for _, t in rows[lo:hi]], BLOCK_BYTES):
                    part = rows[lo + a:lo + b]
                    ends = np.cumsum([len(t) for _, t in part])
                    name, content, start, count = window_runs(b"".join(t for _, t in part), ends, length)
                    owner = np.searchsorted(ends, start, "right")
                    begin = np.append(0, ends[:-1])[owner]
                    found.append((name, content, np.array([i for i, _ in part], np.int64)[owner], start - begin, count))
                name, content, doc, start, count = (np.concatenate(c) for c in zip(*found))
                both = mix(name + content * STEP)
                order = np.argsort(both, kind="stable")
                known = np.zeros(len(name), bool)
                if len(name):
                    new = np.append(True, both[order][1:] != both[order][:-1])
                    known[order] = first_places(doc[order], start[order], new) & ~new
                name = np.where(known, mix(doc.astype(U64) * STEP + start.astype(U64)), name)
                yield pa.RecordBatch.from_pydict({
                    "name": name.astype(np.int64), "content": content.astype(np.int64), "doc_id": doc,
                    "start": start.astype(np.int32), "count": count.astype(np.int32), "known": known})

    return docs.select("doc_id", "text").mapInArrow(
        run, "name long, content long, doc_id long, start int, count int, known boolean")


def sift(runs: DataFrame, per_piece: int) -> DataFrame:
    """Drop runs found once; tell repeats (no name) from runs whose name has several texts.

    The latter keep their name, once per text, and are numbered into pieces of
    at most ``per_piece`` runs.
    """
    def run(batches):
        empty = {"name": np.zeros(0, np.int64), "content": np.zeros(0, np.int64), "doc_id": np.zeros(0, np.int64),
                 "start": np.zeros(0, np.int32), "count": np.zeros(0, np.int32)}
        held, place = empty, 0  # the latest text's first run, and its number under its name

        def emit(rows, keep, piece):
            return pa.RecordBatch.from_pydict({
                "doc_id": rows["doc_id"][keep], "start": rows["start"][keep], "count": rows["count"][keep],
                "name": pa.array(rows["name"][keep], mask=piece[keep] < 0), "piece": piece[keep]})

        for batch in batches:
            rows = {k: batch.column(batch.schema.get_field_index(k)).to_numpy(zero_copy_only=False) for k in empty}
            known = batch.column(batch.schema.get_field_index("known")).to_numpy(zero_copy_only=False)
            if known.any():
                yield emit(rows, known, np.full(len(known), -1, np.int32))
                rows = {k: v[~known] for k, v in rows.items()}
            if not len(rows["name"]):
                continue
            rows = {k: np.concatenate([held[k], v]) for k, v in rows.items()}
            name, content = rows["name"], rows["content"]
            other = np.append(True, name[1:] != name[:-1])
            new = other | np.append(True, content[1:] != content[:-1])
            repeat = first_places(rows["doc_id"], rows["start"], new) & ~new
            yield emit(rows, repeat, np.full(len(name), -1, np.int32))

            texts = np.flatnonzero(new)
            first = {k: v[texts] for k, v in rows.items()}
            index = np.arange(len(texts))
            begun = np.maximum.accumulate(np.where(other[texts], index, 0))
            number = index - begun + np.where(begun == 0, place, 0)
            same = first["name"][1:] == first["name"][:-1]
            mixed = (number > 0) | np.append(same, False)
            # The last text waits for the next batch, which may hold its name's next text.
            mixed[-1] = False
            yield emit(first, mixed, (number // per_piece).astype(np.int32))
            held, place = {k: v[-1:] for k, v in first.items()}, int(number[-1])
        if place:
            yield emit(held, np.array([True]), np.array([place // per_piece], np.int32))

    return runs.mapInArrow(run, "doc_id long, start int, count int, name long, piece int")


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions sorted by at least ``depth`` bytes from there on, by doubling."""
    n = len(data)
    keys = words_at(data.tobytes()).byteswap()
    done = 8
    while True:
        order = np.argsort(keys, kind="stable")
        if done >= depth:
            return order
        ranks = np.empty(n + done, np.int64)
        ranks[n:] = 0
        ranks[order] = np.cumsum(np.append(1, keys[order][1:] != keys[order][:-1]))
        keys = ranks[:n] << 32 | ranks[done:]
        done *= 2


def equal_prefixes(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in suffix order, and where a class of equal ``length``-byte prefixes begins there.

    Two neighbours in suffix order with the same first byte share one byte
    more than their successors do. The inverse of the transform's last-to-first
    mapping leads to these successors, so each pass settles all neighbours
    whose common prefix is one longer than in the pass before, and those left
    after ``length`` - 1 bytes share the whole window.
    """
    order = suffix_order(data, length + 1)
    n = len(order)
    rank = np.empty(n + 1, np.int32)
    rank[order] = np.arange(n, dtype=np.int32)
    rank[n] = -1
    following = rank[order + 1]
    border = np.ones(n, bool)
    border[1:] = data[order[1:]] != data[order[:-1]]
    open_ = np.flatnonzero(~border)
    above, below = following[open_ - 1], following[open_]
    counted = np.zeros(n + 1, np.int32)
    for _ in range(length - 1):
        if not len(open_):
            break
        np.cumsum(border, out=counted[:-1], dtype=np.int32)
        settled = counted[above] != counted[below]
        if not settled.any():
            break
        border[open_[settled]] = True
        stay = ~settled
        open_, above, below = open_[stay], above[stay], below[stay]
    return order, border


def repeated_windows(texts: list[bytes], docs: np.ndarray, starts: np.ndarray, counts: np.ndarray,
                     length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    """For runs sorted by place: the run of each window, its offset there, whether it repeats an earlier one."""
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), sizes)
    offset = np.arange(len(data)) - begins[owner]
    window = offset < counts[owner]
    order, border = equal_prefixes(data, length)
    classes = np.flatnonzero(border)
    first = np.minimum.reduceat(np.where(window[order], order, len(data)), classes)
    first_of = np.empty(len(data), np.int64)
    first_of[order] = np.repeat(first, np.diff(np.append(classes, len(data))))
    at = np.flatnonzero(window)
    owner, offset, first = owner[at], offset[at], first_of[at]
    first_owner = np.searchsorted(begins, first, "right") - 1
    place, first_place = starts[owner] + offset, starts[first_owner] + first - begins[first_owner]
    return owner, offset, (docs[owner] != docs[first_owner]) | (place != first_place), joined


def compare_runs(cut: DataFrame, length: int, per_piece: int) -> DataFrame:
    """Repeats among the runs of each piece; sorted input.

    Rows with digests are the first windows of pieces that are not alone
    under their name, to be compared across pieces.
    """
    def run(batches):
        waiting: list[tuple] = []

        def settle(rows):
            rows.sort(key=lambda r: (r[2], r[3]))
            name, piece, doc, start, count, text = zip(*rows)
            docs, starts, counts = np.array(doc), np.array(start, np.int64), np.array(count, np.int64)
            owner, offset, again, joined = repeated_windows(list(text), docs, starts, counts, length)
            o, f = owner[again], offset[again]
            fresh = np.flatnonzero(np.append(True, (np.diff(o) != 0) | (np.diff(f) != 1))[:len(o)])
            none = pa.nulls(len(fresh), pa.int64())
            yield pa.RecordBatch.from_pydict({
                "doc_id": docs[o[fresh]], "start": (starts[o] + f)[fresh].astype(np.int32),
                "count": np.diff(np.append(fresh, len(o))).astype(np.int32), "digest_a": none, "digest_b": none})
            sizes: dict = {}
            for key in zip(name, piece):
                sizes[key] = sizes.get(key, 0) + 1
            shared = np.array([p > 0 or sizes[k, p] >= per_piece for k, p in zip(name, piece)])
            keep = ~again & shared[owner]
            if keep.any():
                o, f = owner[keep], offset[keep]
                lengths = np.fromiter(map(len, text), np.int64)
                at = (np.cumsum(lengths) - lengths)[o] + f
                words = words_at(joined)
                steps = [*range(0, length - 7, 8), length - 8]
                digests = [mix(sum(words[at + s] * FACTORS[(i + j) % 64] for i, s in enumerate(steps))).astype(np.int64)
                           for j in (5, 29)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": docs[o], "start": (starts[o] + f).astype(np.int32),
                    "count": np.ones(len(o), np.int32), "digest_a": digests[0], "digest_b": digests[1]})

        size, key = 0, None
        for batch in batches:
            for row in zip(*columns(batch, "name", "piece", "doc_id", "start", "count", "text")):
                if row[:2] != key and size >= SORTED_BYTES:
                    yield from settle(waiting)
                    waiting, size = [], 0
                key = row[:2]
                waiting.append(row)
                size += len(row[5])
        if waiting:
            yield from settle(waiting)

    return cut.mapInArrow(run, "doc_id long, start int, count int, digest_a long, digest_b long")


def repeated_spans(docs: DataFrame, length: int = 100, per_piece: int = RUNS_PER_PIECE) -> DataFrame:
    """Runs of windows (doc_id, start, count) that repeat an earlier window of the corpus."""
    runs = named_runs(docs, length).repartition("name").sortWithinPartitions("name", "content", "doc_id", "start")
    marks = stored(sift(runs, per_piece))
    spots = (marks.filter("name is not null").groupBy("doc_id")
             .agg(F.collect_list(F.struct("name", "piece", "start", "count")).alias("spots")))

    def cut(batches):
        for batch in batches:
            for doc_id, data, places in zip(*columns(batch, "doc_id", "packed", "spots")):
                text = unpack(data)
                rows = [(p["name"], p["piece"], doc_id, p["start"], p["count"],
                         text[p["start"]:p["start"] + p["count"] + length - 1]) for p in places]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                    ["name", "piece", "doc_id", "start", "count", "text"])

    texts = (packed(docs).join(spots, "doc_id")
             .mapInArrow(cut, "name long, piece int, doc_id long, start int, count int, text binary")
             .repartition("name", "piece").sortWithinPartitions("name", "piece"))
    compared = stored(compare_runs(texts, length, per_piece))
    digest = ["digest_a", "digest_b"]
    across = compared.filter("digest_a is not null")
    first = stored(across.groupBy(digest).agg(F.min(F.struct("doc_id", "start")).alias("first")))
    later = across.join(first, digest).filter("struct(doc_id, start) > first")
    spans = ["doc_id", "start", "count"]
    return (marks.filter("name is null").select(spans)
            .unionByName(compared.filter("digest_a is null").select(spans)).unionByName(later.select(spans)))


def merged(spans: list[dict], length: int, size: int) -> list[tuple[int, int]]:
    """Byte ranges that the windows of all spans cover, in order, apart from each other."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((s["start"], min(s["start"] + s["count"] + length - 1, size)) for s in spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def remove_repeats(docs: DataFrame, length: int = 100, per_piece: int = RUNS_PER_PIECE, also: tuple[str, ...] = ()) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or earlier in the same
    one; strings are judged on the whole input, and never cross documents.
    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 (of the remaining UTF-8 bytes), text (those bytes, without any
    character that a cut left incomplete) and the columns ``also`` of ``docs``,
    one row per input row. Null texts count as empty, and texts shorter than
    ``length`` stay whole. Rows under one doc_id are the same document.
    """
    spans = (repeated_spans(docs, length, per_piece).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "count")).alias("spans")))
    numbers = ("doc_id", "n_bytes", "n_removed", "n_spans")

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, data, places in zip(*columns(batch, "doc_id", "packed", "spans")):
                text = unpack(data)
                gone = merged(places or [], length, len(text))
                kept = b"".join(text[a:b] for a, b in zip([0, *(b for _, b in gone)], [*(a for a, _ in gone), len(text)]))
                rows.append((doc_id, len(text), len(text) - len(kept), len(gone), sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
            cells = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(cells, (*[pa.int64()] * 4, pa.string(), pa.string()))]
                + [batch.column(batch.schema.get_field_index(c)) for c in also],
                [*numbers, "kept_sha256", "text", *also])

    texts = packed(docs, *also)
    fields = [*(StructField(c, LongType()) for c in numbers), StructField("kept_sha256", StringType()),
              StructField("text", StringType()), *(texts.schema[c] for c in also)]
    return texts.join(spans, "doc_id", "left").mapInArrow(run, StructType(fields))
