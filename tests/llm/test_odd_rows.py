"""URL rules and quality statistics by brute force, empty tables, and the pipeline's stages, on small invented rows."""

import random

import pytest

import corpus_pipeline
from joinery.llm import extract, quality, repeats, tokens, toxicity, urls

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_url_rules_equal_trying_every_rule(spark):
    rng = random.Random(6)
    hosts = [".".join(rng.choices(["a", "b", "ab", "com", "x-y"], k=rng.randint(1, 4))) for _ in range(60)]
    paths = ["/", "/a", "/a/", "/a/b", "/ab/"]
    rules = {(rng.choice(hosts), rng.choice(paths)): rng.choice(["allow", "block"]) for _ in range(50)}
    cases = [None, "", "a.com/a", "http://", "http:///a", "HTTP://A.COM?x=/a/", "://com#/"]
    cases += [f"http://{rng.choice(['', 'b.', 'AB.'])}{rng.choice(hosts)}{rng.choice(['', *paths, '/a/b?/x', '/A/', '?/a'])}" for _ in range(400)]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(cases + cases[:9])], "page_id long, url string, host string, rule string")
    table = spark.createDataFrame([(*rule, verdict) for rule, verdict in rules.items()], "host string, path string, verdict string")
    got = {r.page_id: r for r in urls.judge_urls(pages.repartition(5), table).collect()}
    assert len(got) == len(cases) + 9
    for i, url in enumerate(cases):
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            end = min([k for k in map(rest.find, "/?#") if k >= 0], default=len(rest))
            host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fitting = [(len(h + p), len(h), h + p, v) for (h, p), v in rules.items() if host and ("." + host).endswith("." + h) and path.startswith(p)]
        *_, rule, verdict = max(fitting, default=(0, 0, None, "allow"))
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, verdict), url


def test_base_statistics_of_quality(spark):
    texts = [None, "", "\n \n", "a a\n\na a\nb", "é# <b>|x|\x1c$ %", "w " * 200, " ".join(f"v{i}é" for i in range(60)) + "\nx y\nx y\n x y"]
    docs = spark.createDataFrame([(i, t, None, "s", 0) for i, t in enumerate(texts)], DOCS)
    for row in quality.judge(docs, tokens.vocabulary_file("piece_bpe_32k.model")).collect():
        text = texts[row.doc_id] or ""
        own, lines = [w.decode() for w in text.encode().split()], [x for x in text.split("\n") if x.encode().split()]
        windows = [tuple(own[k:k + 3]) for k in range(len(own) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(own), sum(map(len, own)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(own) < 50 or 100 * len(repeated) > 50 * len(own)) and not (row.base_failed and row.kept)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    rules = spark.createDataFrame([("com", "/", "allow")], "host string, path string, verdict string")
    for result in (urls.judge_urls(pages, rules), extract.extract_text(pages), repeats.remove_repeats(docs),
                   quality.judge(docs, tokens.vocabulary_file("piece_bpe_32k.model")), toxicity.score_toxicity(docs, labels)):
        assert result.count() == 0


@pytest.mark.parametrize("rows", [0, 40])
def test_stages_keep_columns_and_take_odd_rows(spark, small_root, rows):
    """Each stage gets made-up rows with nulls, ties, copies and empty texts, whatever the stage before would have kept."""
    rng = random.Random(9)
    long = " ".join(rng.choices(["ash", "birch", "cedar", "elm", "fir", "the", "of"], k=4000))
    texts = [None, "", "one", long, long, long + " oak"] + [" ".join(rng.choices(long.split()[:900], k=120)) for _ in range(34)]
    docs = spark.createDataFrame([(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else "s", None) for i, t in enumerate(texts[:rows])], DOCS)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, small_root)
        got = out.collect()
        assert {r.doc_id for r in got} <= set(range(rows)), name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.columns == docs.columns, name
        if name == "near duplicates" and rows:
            assert len({r.doc_id for r in got} & {3, 4, 5}) == 1
