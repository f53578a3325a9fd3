"""Near-duplicate documents: MinHash bands find candidates, odd sketches sift them, full sets confirm.

An odd sketch folds a MinHash signature into a small bitmap by flipping one
bit per sample. Equal samples cancel in the XOR of two sketches, so its
population count tells high similarities apart more finely than a sketch of
the same size that counts matches. A second one folds the whole set: its XOR
never has more bits than the sets have differing shingles, which rules out
most pairs of shorter texts for certain.
"""

from __future__ import annotations

import string
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinery.llm.tables import packed, stored, unpack
from joinery.llm.text import columns, slices, utf8

BANDS, ROWS_PER_BAND = 32, 4
SKETCH_BITS = 512
PICKS = 7
BLOCK = 2_000
FOLD = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
SLICE = 300_000
BASE = np.uint64(0x9E3779B97F4A7C15)
U64 = np.uint64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U64(27))) * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's runs of ``width`` words."""
    rows = [t.translate(FOLD).split() for t in texts]
    words = [w for row in rows for w in row]
    if not words:
        return [np.zeros(0, U64) for _ in rows]
    # Hash every word by its bytes, a position at a time over all words that long.
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"".join(words), np.uint8).astype(U64) + U64(1)
    starts = np.cumsum(lengths) - lengths
    position = np.arange(len(data)) - np.repeat(starts, lengths)
    hashed = np.add.reduceat(mix(data + (position.astype(U64) << U64(9))), starts)
    hashed = mix(hashed + lengths.astype(U64))
    out, at = [], 0
    for row in rows:
        h = hashed[at:at + len(row)]
        at += len(row)
        n = max(len(h) - width + 1, min(len(h), 1))
        total = np.full(n, len(h) if len(h) < width else width, U64)
        for i in range(min(width, len(h))):
            total = total * BASE + h[i:i + n]
        out.append(np.unique(mix(total)))
    return out


def signature(hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """For each seed, the smallest of all hashes under that seed's permutation."""
    best = np.full(len(seeds), np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(hashes), 2048):
        part = hashes[i:i + 2048]
        low, high = (part & U64(0xFFFFFFFF)).astype(np.uint32), (part >> U64(32)).astype(np.uint32)
        np.minimum(best, ((low * seeds[:, None]) ^ (high * seeds[::-1, None])).min(1), out=best)
    return best


def seeds() -> np.ndarray:
    """One odd multiplier per signature sample."""
    return np.random.default_rng(11).integers(1, 1 << 31, BANDS * ROWS_PER_BAND, np.uint32) * np.uint32(2) + np.uint32(1)


def odd_sketch(hashes: np.ndarray) -> np.ndarray:
    """A bitmap of ``SKETCH_BITS`` bits, as 64-bit words, in which every hash flips one bit."""
    bits = np.bincount((hashes % U64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """Size, digest, band keys and odd sketches of each document's shingle set; digest and rest null if empty.

    ``samples`` is the sketch of the MinHash samples, ``all`` that of the whole set.
    """
    schema = ("doc_id long, n_shingles long, digest_a long, digest_b long, "
              "bands array<long>, samples array<long>, all array<long>")

    def run(batches):
        own, sample = seeds(), np.arange(BANDS * ROWS_PER_BAND, dtype=U64)
        for batch in batches:
            ids, texts = columns(batch, "doc_id")[0], utf8(batch, "text")
            for lo, hi in slices(texts, SLICE):
                out = []
                for doc_id, found in zip(ids[lo:hi], shingle_sets(texts[lo:hi], width)):
                    if not len(found):
                        out.append((doc_id, 0, None, None, None, None, None))
                        continue
                    digests = [int(mix(found + U64(i)).sum().astype(np.int64)) for i in (1, 2)]
                    samples = mix(signature(found, own).astype(U64) | (sample << U64(32)))
                    keys = mix(samples.reshape(BANDS, ROWS_PER_BAND) * np.array([1, 3, 5, 7], U64)).sum(1)
                    out.append((doc_id, len(found), *digests, keys.astype(np.int64), odd_sketch(samples.ravel()), odd_sketch(found)))
                longs = pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 4 + [longs] * 3)],
                    ["doc_id", "n_shingles", "digest_a", "digest_b", "bands", "samples", "all"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def odd_bits(a: Column, b: Column) -> Column:
    """Population count of the XOR of two odd sketches."""
    return reduce(Column.__add__, (F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH_BITS // 64)))


def alike(a: Column, b: Column, percent: int) -> Column:
    """Whether two nodes' sketches allow their sets to share ``percent`` of their union.

    Sets of similarity s differ in about 2k(1 - s) of the k samples that each
    sketch folds, which leaves n/2 (1 - (1 - 2/n)^(2k(1 - s))) odd bits of n;
    s is taken 0.22 lower, which at 75 percent allows 96 odd bits and loses 2
    pairs in a million, fewer than the bands do. Sets of together m
    shingles may differ in m (1 - s) / (1 + s) of them, which bounds the odd
    bits of the whole sets without error.
    """
    differing = 2 * BANDS * ROWS_PER_BAND * (1 - percent / 100 + 0.22)
    most = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** differing)
    return ((odd_bits(a["all"], b["all"]) * (100 + percent) <= (a["size"] + b["size"]) * (100 - percent))
            & (odd_bits(a["samples"], b["samples"]) <= int(most)))


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node but the roots; a root is the smallest id of its component.

    ``links`` has (a, b) with a != b. Every node keeps a link to its smallest
    neighbour, its other neighbours are linked there too, and all links then
    jump to their target's target, so paths halve each round.
    """
    links = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    while True:
        best = stored(links.groupBy("node").agg(F.min("root").alias("best"), F.count("*").alias("n")))
        targets = best.select(F.col("node").alias("root"), F.col("best").alias("next"))
        if best.filter("n > 1").isEmpty() and best.join(targets, F.col("best") == F.col("root")).isEmpty():
            return best.select("node", F.col("best").alias("root"))
        others = links.join(best, "node").filter("root != best").select(F.col("root").alias("node"), F.col("best").alias("root"))
        both = best.select("node", F.col("best").alias("root")).unionByName(others)
        links = stored(both.join(targets, "root", "left")
                       .select("node", F.coalesce("next", "root").alias("root")).filter("node != root").distinct())


def shared_bands(nodes: DataFrame) -> DataFrame:
    """(band, id, low) of the nodes whose band key others have too; low is the smallest id among them."""
    banded = nodes.select("id", F.explode("bands").alias("band"))
    buckets = stored(banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                     .filter("low < high").drop("high"))
    return stored(banded.join(buckets, "band"))


def sifted(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs (a, b) whose sketches are alike."""
    sketch_a, sketch_b = (nodes.select(F.col("id").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    return (pairs.filter("a != b").distinct().join(sketch_a, "a").join(sketch_b, "b")
            .filter(alike(F.col("sketch_a"), F.col("sketch_b"), percent)).select("a", "b"))


def split_buckets(shared: DataFrame, roots: DataFrame, nodes: DataFrame) -> DataFrame:
    """(band, id, root, sketch, n) of the nodes in buckets that hold several components; n is the bucket's size."""
    rooted = stored(shared.select("band", "id").join(roots.withColumnRenamed("node", "id"), "id", "left")
                    .withColumn("root", F.coalesce("root", "id")))
    split = (rooted.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("n"))
             .filter("least < most").select("band", "n"))
    return stored(rooted.join(split, "band").join(nodes.select("id", "sketch"), "id"))


def pairs_with_picks(members: DataFrame, percent: int) -> DataFrame:
    """Alike pairs of different components, each node against ``PICKS`` members of its bucket.

    The picks follow hashes that differ between bands. This joins most of a
    large group at a cost in proportion to its rows.
    """
    node = F.struct("id", "root", "sketch")
    picks = members.groupBy("band").agg(
        F.array(*[F.min_by(node, F.xxhash64("id", "band", F.lit(i))) for i in range(PICKS)]).alias("picks"))
    met = F.filter("picks", lambda x: (x.root != F.col("root")) & alike(x.sketch, F.col("sketch"), percent))
    return (members.join(picks, "band").select("id", F.explode(F.array_distinct(F.transform(met, lambda x: x.id))).alias("other"))
            .select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).distinct())


def pairs_apart(members: DataFrame, percent: int) -> DataFrame:
    """All alike pairs of nodes that share a bucket but lie in different components.

    Sketches are compared within the join, so only alike pairs leave it. The
    members of a large bucket are dealt to blocks of about ``BLOCK`` nodes,
    each of which meets the whole bucket in a task of its own.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    one = members.select("band", F.pmod(F.xxhash64("id"), blocks).alias("block"),
                         F.col("id").alias("a"), F.col("root").alias("root_a"), F.col("sketch").alias("sketch_a"))
    other = members.select("band", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"),
                           F.col("id").alias("b"), F.col("root").alias("root_b"), F.col("sketch").alias("sketch_b"))
    apart = (F.col("a") > F.col("b")) & (F.col("root_a") != F.col("root_b"))
    return (one.join(other, (one.band == other.band) & (one.block == other.block) & apart
                     & alike(F.col("sketch_a"), F.col("sketch_b"), percent)).select("a", "b").distinct())


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""
    both = (pairs.select("a", "b").join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.filter(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Components of documents linked by at least ``percent`` common shingles of ``width`` words.

    Returns doc_id, n_shingles, component_id (the smallest linked doc_id) and
    kept (true for that document), one row per input row. Words are cut at
    ASCII white space and A-Z lower-cased. A shorter text is one shingle;
    null texts and texts without words have none and are linked with nothing.
    Other columns are ignored.

    Texts with equal sets form one class, which its smallest id stands for, so
    large groups of copies cost no comparisons. Three rounds follow: one pair for
    each document with the first member of its buckets, then pairs with a few
    picked members where a bucket still has several components, and at last all
    pairs across the components that are left in a bucket.
    """
    sketched = stored(sketch_documents(docs, width))
    digest = ["digest_a", "digest_b"]
    classes = stored(sketched.filter("n_shingles > 0").groupBy(digest).agg(F.min("doc_id").alias("id")))
    sketch = F.struct("samples", "all", F.col("n_shingles").alias("size"))
    nodes = stored(sketched.select("bands", sketch.alias("sketch"), F.col("doc_id").alias("id")).dropDuplicates(["id"])
                   .join(classes.select("id"), "id", "left_semi"))
    shared = shared_bands(nodes)

    def run(batches):
        for batch in batches:
            ids, texts = columns(batch, "doc_id", "packed")
            texts = [unpack(t) for t in texts]
            for lo, hi in slices(texts, SLICE):
                found = [x.astype(np.int64) for x in shingle_sets(texts[lo:hi], width)]
                yield pa.RecordBatch.from_pydict({"id": pa.array(ids[lo:hi], pa.int64()),
                                                  "shingles": pa.array(found, pa.list_(pa.int64()))})

    texts = packed(docs).join(shared.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = stored(texts.mapInArrow(run, "id long, shingles array<long>"))
    # Of the smallest members of its buckets, each node meets the one that it shares most bands with.
    met = shared.filter("id != low").groupBy("id", "low").agg(F.count("*").alias("bands"))
    first = sifted(met.groupBy(F.col("id").alias("a")).agg(F.max_by("low", F.struct("bands", -F.col("low"))).alias("b")),
                   nodes, percent)
    links = stored(confirmed(first, sets, percent))
    for pairs in (pairs_with_picks, pairs_apart):
        members = split_buckets(shared, components(links), nodes)
        links = stored(links.unionByName(confirmed(pairs(members, percent), sets, percent)))
    roots = components(links)

    labelled = stored(classes.join(roots.withColumnRenamed("node", "id"), "id", "left")
                      .select(*digest, F.coalesce("root", "id").alias("component_id")))
    return (sketched.select("doc_id", "n_shingles", *digest).join(labelled, digest, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
