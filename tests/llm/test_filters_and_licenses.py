"""License scan, whitening and filter audit against brute-force versions, on small invented rows that include odd ones."""

import re
from itertools import permutations

import numpy as np
import pytest

from joinery.llm import audit, licenses, whitening

DOCS = "doc_id long, text string, lang string, word string, label string, part string"


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.fixture(scope="module")
def license_texts():
    """Made-up texts around published license notices."""
    filler = "zebra quilt amber under the license of trees version 3 and " * 9
    mit, gpl = (max((text for label, _, text in licenses.NOTICES if label == name), key=len) for name in ("mit", "gpl-3"))
    return {
        None: "", "": "", " \x00\n--": "", "Released under the MIT License.": "mit",
        "under the\nMIT--license under the mit LICENSE": "mit", "under the mit licenses": "",
        filler + "Apache License, (Version) 2.0 " + filler: "apache-2", "cc by nc cc by-nc": "cc-by-nc",
        filler + "This work is licensed under the GNU General Public License, version 3." + filler: "gpl-3",
        "Licensed under the GNU Lesser General Public License, version 3": "lgpl-3",
        filler + mit.replace("sublicense, ", "").replace(" ", "\n * ") + filler: "mit",
        filler * 40 + gpl: "gpl-3", filler: "", "Kelvin under the mİt license ÉTÉ": "",
        "Licensed under CC BY-NC-SA 4.0. All rights reserved.": "all-rights-reserved,cc-by-nc,cc-by-nc-sa",
    }


def test_license_labels_and_places(spark, license_texts):
    texts = list(license_texts)
    rows = [(i, t, None, "w", "l", "p") for i, t in enumerate(texts)] + [(None, texts[3], "", "", "", ""), (3, texts[3], "", "", "", "")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, DOCS).repartition(3)).collect()
    assert len(got) == len(rows)
    for row in got:
        text = texts[3 if row.doc_id is None else row.doc_id]
        own = words(text)
        places = [(i, label) for label, phrase in licenses.PHRASES for i in range(len(own))
                  if own[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(own), len(places), min(starts, default=None), max(starts, default=None)), text
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert row.labels == license_texts[text], text
        assert 0 <= row.score <= 1 and (row.score > 0) == (row.labels != "")
    assert licenses.scan_licenses(spark.createDataFrame([], DOCS)).count() == 0


def test_every_block_above_the_threshold_is_found(spark):
    """Compares with all blocks and templates, on made-up texts of few words, where matches are many."""
    rng = np.random.default_rng(3)
    notices = [(f"l{i}", f"f{i}", " ".join(rng.choice(list("abcdefghijklmnop"), size=n))) for i, n in enumerate([3, 5, 9, 14, 20])]
    texts = [" ".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), size=n, p=np.r_[np.full(10, .07), np.full(16, .3 / 16)]))
             for n in rng.integers(1, 90, 60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", licenses.words_of("text").alias("words"))
    got = {r.doc_id: (set(r.found), r.score) for r in licenses.match_notices(docs, ["doc_id"], notices, 80).collect()}
    expected = {}
    for i, text in enumerate(texts):
        own, found, best = text.split(), set(), 0
        for label, _, notice in notices:
            template, half = set(notice.split()), 4
            while half < len(notice.split()):
                half *= 2
            for start in range(0, len(own), half):
                share = len(template & set(own[start:start + 2 * half])) / len(template)
                if share >= 0.8:
                    found, best = found | {label}, max(best, share)
        if found:
            expected[i] = found, best
    assert got == expected and 10 < len(expected) < 60


@pytest.mark.parametrize("kind", ["random", "graded", "repeated", "low rank", "split"])
def test_directions_equal_a_library_solver(kind):
    rng = np.random.default_rng(5)
    a = rng.normal(size=(90, 24))
    if kind == "graded":
        a *= 10.0 ** -np.linspace(0, 11, 24)
    elif kind == "repeated":
        a = np.linalg.qr(a)[0] * np.repeat([3.0, 2, 1], 8)
    elif kind == "low rank":
        a = a[:, :4] @ rng.normal(size=(4, 24))
    elif kind == "split":
        a = np.diag(np.repeat([2.0, 1], 12))
    r = np.linalg.qr(a, "r")
    squared, v = whitening.principal_directions(r, 24)
    expected = np.linalg.svd(r, compute_uv=False)
    assert np.allclose(np.sqrt(squared), expected, rtol=0, atol=1e-13 * expected[0])
    assert v.shape[1] == (4 if kind == "low rank" else 24)
    assert np.abs(v.T @ v - np.eye(v.shape[1])).max() < 1e-12
    assert np.abs(r.T @ (r @ v) - v * squared[:v.shape[1]]).max() < 1e-12 * squared[0]


def test_whitening_equals_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 5
    x[7] = x[8]
    rows = [(i, v.tolist(), "n") for i, v in enumerate(x)]
    odd = [(900, None, ""), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""), (902, [float("nan")] * 6, ""), (903, [float("-inf")] * 6, ""),
           (904, [], ""), (905, [1.0, 2.0], "")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n string").repartition(5)
    got = whitening.whiten(vectors, most=4).toPandas()
    assert len(got) == 300 * 4 and got["n"].eq(300).all() and got["identity_error"].max() < 1e-9
    cells = np.floor(64 * x.astype(np.float32).astype(float)).astype(int) + 1_000_000
    away = 300 * cells - cells.sum(0)
    values, directions = np.linalg.eigh((away / 300).T @ (away / 300) / 300)
    values, directions = values[::-1], directions[:, ::-1]
    for i, part in got.sort_values("vec_id").groupby("component"):
        own = away / 300 @ directions[:, i - 1] / np.sqrt(values[i - 1])
        sign = np.sign(own[0] * part["whitened"].iloc[0])
        assert np.allclose(part["whitened"], sign * own, atol=1e-9)
        assert np.allclose(part["explained"], values[i - 1] / values.sum())
        assert part["deviation"].tolist() == (away ** 2).sum(1).tolist()
    assert whitening.whiten(vectors.filter("vec_id >= 900")).count() == 0
    assert whitening.whiten(vectors.limit(0)).count() == 0
    huge = spark.createDataFrame([(1, [3e38, 1.0]), (2, [-3e38, 2.0]), (None, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert {(r.vec_id, r.component) for r in whitening.whiten(huge).collect()} == {(1, 1), (2, 1), (None, 1)}


def test_audit_equals_running_every_order(spark):
    """Made-up texts that fail the filters in many combinations."""
    rng = np.random.default_rng(2)
    texts = [None, "", " \n", "É" * 300, "A b " * 150]
    for i in range(60):
        n = int(rng.choice([20, 260]))
        own = [str(w) for w in rng.integers(0, int(rng.choice([9, 4000])), n)]
        texts.append(" ".join(own) + ("$" if i % 4 == 0 else "") + (" ABCDEFGHIJ" * 8 if i % 5 < 2 else ""))
    texts += texts[::3]
    docs = [(i * 3, t, [None, "en", "en", "de"][i % 4], "w", "l", "p") for i, t in enumerate(texts)]
    labels = [(i * 3, int(i % 2), int(i % 5 == 0)) for i in range(len(texts))] + [(1, 1, 1), (6, None, None), (None, 1, 1)]
    extra = [(None, "x", "en", "", "", ""), docs[10]]
    got = audit.audit_filters(spark.createDataFrame(docs + extra, DOCS).repartition(4),
                              spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    seen, fails, parts = set(), {}, {}
    for doc_id, text, lang, *_ in docs:
        text = text or ""
        own = text.encode().split()
        fails[doc_id] = {f for f, fail in zip("ABCDE", [
            len(own) < 200, 100 * len(set(own)) < 50 * len(own), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            bool(re.search(r"[#$%&*|]", text)), text in seen]) if fail}
        seen.add(text)
        parts.setdefault(lang or "", []).append(doc_id)
    good, toxic = ({d for d, *marks in labels if marks[k] == 1} for k in (0, 1))
    expected, shapley = {}, {}
    for part, ids in parts.items():
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                failing = {i for i in ids if f in fails[i]}
                removed = left & failing
                left -= removed
                expected[part, "".join(order), step] = [len(left), len(removed), len(failing) - len(removed),
                                                        sum(fails[i] == {f} for i in ids), len(removed & good), len(removed & toxic)]
                shapley[part, f] = shapley.get((part, f), 0) + len(removed)
    assert len(got) == len(expected) == 3 * 600
    for row in got:
        part, order, step, *figures, total = row
        assert figures == expected[part, order, step] and total == shapley[part, order[step - 1]]
    assert len({tuple(f) for f in expected.values()}) > 50


def test_audit_of_no_documents(spark):
    assert audit.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([(1, 1, 1)], "doc_id long, quality int, toxic int")).count() == 0
