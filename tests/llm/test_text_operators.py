"""Text operators against brute-force versions, on small invented rows that include odd ones."""

import hashlib
import math
import os
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from joinery.llm import extract, mixing, neardup, packing, quality, repeats, tokens, topk, toxicity, urls

DOCS = "doc_id long, text string, lang string, source string, n_chars string, length string, name string"


@pytest.fixture(scope="module")
def texts():
    """Made-up word salad with copies, near copies, shared passages, repeats, and odd rows."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeéinorstü", k=rng.randint(1, 9))) for _ in range(400)]
    out = [None, "", " \n\t ", "word", "a b c d", "aaaa" * 90, "so so so " * 60, "x<|endoftext|>'ll y z　 \x1c漢字😀"]
    shared = " ".join(rng.choices(words, k=40))
    for i in range(30):
        own = rng.choices(words, k=rng.randint(60, 300))
        out += [" ".join(own), " ".join(own[:30]) + "\n" + shared + " " + " ".join(own[30:])]
        if i % 3 == 0:
            own[5] = "changed"
            out += [" ".join(own), " ".join(own).upper()]
    return out + [" ".join(rng.choices(words, k=6000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 4}", "x", "y", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokens.vocabulary_file("byte_bpe_50k.json"))


def test_token_counts_equal_the_library(docs, texts, library, empty):
    vocabulary = tokens.vocabulary_file("byte_bpe_50k.json")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in tokens.count_tokens(docs, vocabulary).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                   for i, t in enumerate(texts)}
    assert tokens.count_tokens(empty, vocabulary).count() == 0


def test_packing_round_trip(docs, texts, library, empty):
    vocabulary = tokens.vocabulary_file("byte_bpe_50k.json")
    rows = packing.pack(docs, vocabulary, capacity=256).collect()
    whole = {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    parts, bins = {}, {}
    for r in rows:
        ids = whole[r.doc_id][r.start:r.start + r.length]
        assert len(ids) == r.length and r.ids_crc32 == crc32(np.array(ids, "<u4").tobytes())
        parts.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, ids in whole.items():
        pieces = sorted(parts[i])
        assert [p for p, *_ in pieces] == list(range(len(pieces))) and sum(n for *_, n in pieces) == len(ids)
        assert all(n == 256 for *_, n in pieces[1:])
    for places in bins.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert len(bins) <= 1.1 * sum(map(len, whole.values())) / 256 + 1
    assert packing.pack(empty, vocabulary).count() == 0


def test_near_duplicates_equal_all_pairs(docs, texts, empty):
    def shingles(text):
        words = (text or "").encode().translate(neardup.FOLD).split()
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(1, len(words))))}

    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0:
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(docs).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert neardup.near_duplicates(empty).count() == 0


def test_pairs_at_the_threshold_with_unlike_sketches(spark):
    # Made-up texts that share 60 of 80 shingles; of thousands like them, these have the most unlike MinHash samples.
    rows = []
    for seed in (2084, 3786, 4391, 5898, 8713, 8900, 10159):
        words = [f"{seed}x{i}" for i in range(74)]
        rows += [(2 * seed, " ".join(words)), (2 * seed + 1, " ".join(words[:64] + [f"{seed}y{i}" for i in range(10)]))]
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i // 2 * 2 for i, _ in rows}


@pytest.mark.parametrize("per_piece", [2, 8192])
def test_repeats_equal_a_scan_of_all_windows(docs, texts, per_piece):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            window = data[k:k + 100]
            if window in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[i] = (len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in repeats.remove_repeats(docs, per_piece=per_piece).collect()}
    assert got == expected


def test_mix_meets_the_targets(docs, empty):
    rows = mixing.mix(docs).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix(docs.repartition(5)).collect()), key=str)
    sources = {}
    for r in rows:
        assert r.taken <= 3 * r["size"]
        sources.setdefault(r.source, []).append(r)
    names = sorted(sources, key=lambda s: (s is None, s))
    size = {s: sum(r["size"] for r in sources[s]) for s in names}
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, free = {}, set(names)
    while free:
        left = sum(size.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * size[s]}
        target |= {s: 3 * size[s] for s in over} if over else share
        free = free - over if over else set()
    for s in names:
        assert sources[s][0].target == pytest.approx(target[s])
        assert abs(sum(r.taken for r in sources[s]) - target[s]) <= max(r["size"] for r in sources[s])
    assert mixing.mix(empty).count() == 0


def test_the_mix_does_not_depend_on_its_ranges(docs):
    one, many = (sorted(map(tuple, mixing.mix(docs, ranges=n).select("doc_id", "taken").collect())) for n in (1, 9))
    assert one == many


def test_quality_statistics(docs, texts):
    got = {r.doc_id: r for r in quality.judge(docs, tokens.vocabulary_file("piece_bpe_32k.model")).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)} if len(words) < 1000 else None
        assert got[i].n_words == len(words)
        assert covered is None or got[i].n_repeat_words == len(covered)
        assert not got[i].kept if len(words) < 50 else True
    assert not got[6].kept and got[8].kept


def test_quality_limits_on_held_out_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels, vocabulary = spark.read.parquet(f"{root}/labels.parquet"), tokens.vocabulary_file("piece_bpe_32k.model")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    limits = quality.learn_limits(docs, labels, vocabulary)
    held = docs.join(labels.filter(toxicity.held_out("doc_id")), "doc_id")
    judged = quality.judge(held, vocabulary, limits=limits).filter("not base_failed").join(labels, "doc_id")
    counts = {(r.quality, r.kept): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert counts[0, False] >= 0.9 * (counts[0, False] + counts.get((0, True), 0))
    assert counts.get((1, False), 0) <= 0.02 * counts[1, True]
    assert quality.keep_good(held, vocabulary, limits=limits).count() == counts[1, True] + counts.get((0, True), 0)
    assert quality.learn_limits(docs, labels.limit(0), vocabulary) == {}


def test_quality_limits_come_from_all_good_documents(spark):
    """Made-up texts; only the one whose id sorts last by hash is long."""
    ids = spark.range(32_000).withColumn("held", toxicity.held_out("id"))
    last = ids.filter("not held").orderBy(F.xxhash64("id").desc()).first()["id"]
    words = F.expr(f"concat_ws(' ', transform(sequence(1, if(id = {last}, 500, 60)), i -> concat('w', (i * 7 + id) % 600)))")
    docs = ids.select(F.col("id").alias("doc_id"), words.alias("text"), F.lit("en").alias("lang"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    limits = quality.learn_limits(docs, labels, tokens.vocabulary_file("piece_bpe_32k.model"))
    assert limits["en"].longest > 4 * limits["en"].shortest


def test_quality_limits_need_one_pass_without_moving_texts(spark, capsys):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    vocabulary = tokens.vocabulary_file("piece_bpe_32k.model")
    judged = quality.judge_by_labels(docs, labels, vocabulary)
    limits = quality.learn_limits(docs, labels, vocabulary)
    expected = quality.judge(docs, vocabulary, limits=limits)
    assert judged.exceptAll(expected).isEmpty() and expected.exceptAll(judged).isEmpty()
    judged.explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "MapInArrow" not in plan
    kept = quality.keep_good_by_labels(docs, labels, vocabulary)
    assert kept.columns == docs.columns and kept.count() == judged.filter("kept").count()


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
                                   ("net", "/es/", "block")], "host string, path string, verdict string")
    cases = {"https://Example.com/en/1?x": ("example.com/en/", "block"), "http://a.www.example.com/en/": ("www.example.com/en/", "allow"),
             "http://example.com/de": ("com/", "allow"), "http://notexample.com/en/": ("com/", "allow"), "http://x.net/es/": ("net/es/", "block"),
             "http://x.net/esp": (None, "allow"), "http://example.com": (None, "allow"), "no scheme": (None, "allow"), "": (None, "allow"),
             "http://zz.org/en/": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string").repartition(3)
    got = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(cases.values()))


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in rng.normal(size=8).round(1)]) for i in range(300)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, []), (20, vectors[20][1])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    exact = np.floor(64 * np.array([v for _, v in vectors], np.float32).astype(float))
    expected = set()
    for q in range(0, 300, 20):
        scores = exact @ exact[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:20]
        expected |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(order)}
    assert {tuple(r) for r in topk.top_k(df, F.col("vec_id") % 20 == 0).collect()} == expected
    assert topk.top_k(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_top_k_scores_large_components_exactly(spark):
    vectors = [(20, [70_000.5, 3.0]), (1, [1e9, -2.0]), (2, [1e9, -1.0]), (3, [-3e38, 0.0]), (4, [3e38, 1.0]), (5, [0.25, 0.0])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in vectors}
    scores = {i: sum(a * b for a, b in zip(v, whole[20])) for i, v in whole.items() if i != 20}
    order = sorted(scores, key=lambda i: (-scores[i], i))
    got = topk.top_k(df, F.col("vec_id") == 20).orderBy("rank").collect()
    assert [r.vec_id for r in got] == order
    assert [r.score for r in got] == [min(max(scores[i], -2 ** 63), 2 ** 63 - 1) for i in order]


def test_main_text():
    page = ('<title>t</title><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies.</div><article><h1>A &amp; B</h1>'
            '<script>"</p>"</script><p>One <b>bold</b>\n word.<p>Two</article><section id="comments"><p>A reader comment of some length.</p></section>'
            '<form>Name</form><footer>&copy; us</foot')
    assert extract.main_text(page) == "A & B One bold word. Two"
    assert extract.main_text(None) == extract.main_text("") == ""


@pytest.mark.parametrize("page", [
    '<body class="single right-sidebar"><p>{0}</p><p>{1}</p><div class="sidebar">About us.</div></body>',
    '<div class="has-sidebar comments-open"><p>{0}</p><p>{1}</p></div><div id="comments"><article><p>A comment.</p></article></div>',
    '<div class="sidebar-right"><p>{0}</p><div class="text"><p>{1}</p></div><aside>About us.</aside></div><footer>Us</footer>',
    '<div class="banner-page"><article><p>{0}</p><p>{1}</p><ul><li><a>Other</a><li><a>More</a><li><a>Last</a></ul></article></div>',
    '<div class="related-layout"><main><p>{0}</p><p>{1}</p></main><article class="post">A teaser.</article></div>',
    '<form id="page"><article><h1><a href="/">{0}</a></h1><p>{1}</p></article>Name</form>'])
def test_names_of_wrappers_do_not_hide_the_main_text(page):
    title, text = "A title of the usual length", "The main text goes on for a while. " * 8
    assert extract.main_text(page.format(title, text)) == f"{title} {text.strip()}"


def test_neighbours_outweigh_a_name():
    text = "A paragraph of the main text that goes on for a while. " * 5
    page = f'<article><p>{text}</p><p class="notice">{text}</p><p>{text}</p><p class="ad">Buy now!</p><p>{text}</p></article>'
    assert extract.main_text(page) == " ".join([text.strip()] * 4)


def test_the_cut_of_a_long_page_fills_all_shortest_paths():
    """A made-up row of blocks that only their neighbours can settle, against the best labelling found step by step."""
    rng, n = random.Random(5), 3000
    scores, price = [rng.uniform(-1.5, 1.5) for _ in range(n)], 1.0
    away = main = 0.0  # cheapest labelling so far that ends as boilerplate, or as content
    for score in scores:
        away, main = min(away, main + price) + max(score, 0), min(main, away + price) + max(-score, 0)
    labels = extract.min_cut(scores, {(i, i + 1): price for i in range(n - 1)})
    paid = sum(abs(s) for s, x in zip(scores, labels) if x != (s > 0)) + price * sum(a != b for a, b in zip(labels, labels[1:]))
    assert math.isclose(paid, min(away, main))


def test_cheapest_labelling():
    rng = random.Random(3)
    for _ in range(100):
        n = rng.randint(1, 7)
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        edges = {(i, j): rng.uniform(0, 2) for i in range(n) for j in range(i + 1, n) if rng.random() < 0.6}

        def price(x):
            return sum(abs(s) for s, on in zip(scores, x) if (s > 0) != on) + sum(w for (i, j), w in edges.items() if x[i] != x[j])
        best = min(price([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert price(extract.min_cut(scores, edges)) == pytest.approx(best)


@pytest.mark.parametrize("common", [0, 600])
def test_toxic_only_in_combination(common):
    # Made-up texts: each group and each word is as common in toxic as in clean texts, only their meeting tells.
    # With ``common`` words that most texts hold, the telling ones are far from the most frequent.
    rng = random.Random(1)

    def text():
        group, word = rng.randint(0, 1), rng.randint(0, 1)
        others = [f"w{int(rng.paretovariate(0.5)) % 400}" for _ in range(rng.randint(5, 80))]
        others += [f"c{i}" for i in range(common) if rng.random() < 0.6] if common else []
        return " ".join([*others, f"group{group}", f"word{word}"]), int(group == word)

    score = toxicity.FactorizationMachine([(toxicity.terms(t), y) for t, y in (text() for _ in range(2000))]).scorer()
    assert all((score(t) >= 0.7) == y for t, y in (text() for _ in range(500)))
    assert toxicity.FactorizationMachine([]).scorer()("word0 group0") == 0.5


def test_toxicity_on_held_out_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = toxicity.score_toxicity(spark.read.parquet(f"{root}/documents.parquet"), labels).join(labels, "doc_id").filter("held_out")
    counts = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    # This table has under 300 toxic rows to learn from; rare insults are missed, clean texts are not touched.
    assert counts[1, 1] >= 0.8 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.01 * counts[0, 0]
