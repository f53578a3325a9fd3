"""Main text of web pages by minimum-cut labelling of their blocks.

A page is cut into blocks of text. What a block's surroundings, length and
links say of it is the price of labelling it content or boilerplate; edges
between neighbours on the page and in its tree are the price of labelling
them apart. The cheapest labelling is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from html import unescape
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from joinery.llm.text import columns, slices

# Elements whose contents are never text of the page.
HIDDEN = "script|style|noscript|template|svg|iframe|title|textarea|select|button|object|canvas"
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-z][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.I | re.S)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr img".split())
# Elements that hold blocks; all other block elements end with the next one.
CONTAINERS = frozenset("html head body article main section div nav aside footer header form ul ol dl menu table tbody "
                       "thead tfoot tr figure blockquote details dialog fieldset center".split())
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Words in class, id and role that mark boilerplate, and those that mark content. Names with a word
# of state, such as has-sidebar or comments-open, say what a page has, not what the element is.
ASIDE = frozenset("ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent "
                  "cookie cookies copyright disqus footer login masthead menu modal nav navbar navigation newsletter notice "
                  "pager pagination popup promo promoted recommended related replies reply share sharing sidebar signup "
                  "social sponsor sponsored subscribe toolbar widget complementary contentinfo search alert".split())
MAIN = frozenset("article body content entry main post story text".split())
STATE = frozenset("has with no without open opened closed enabled disabled".split())
# Boilerplate with texts of its own, which an <article> inside can belong to.
FOREIGN = frozenset("comment comments disqus replies reply related recommended promo promoted sponsor sponsored".split())
# Parts of a layout that never hold most of a page's text; what does is a wrapper named after them.
LAYOUT = frozenset("sidebar widget menu nav navbar navigation toolbar search login share sharing social".split())
AWAY = frozenset("head nav aside footer form menu dialog".split())

# Prices: of a block's place in the page and of parting neighbours. With what its text looks like
# (-4 to 2.5) they are of one size, so a block's neighbours can outweigh its place.
IN_ASIDE, IN_MAIN, NO_HINT = -4.0, 3.0, 0.0
NEXT_TO, SAME_PARENT = 0.2, 1.0
# Less room than this on an edge is a rounding error.
LEAST = 1e-9


class Place(NamedTuple):
    """What the elements around a block say of it."""

    price: float
    foreign: bool = False  # boilerplate that an <article> inside does not undo
    wrapper: int = 0  # the element named after a part of the layout that the price comes from


def hint(tag: str, attributes: str, outer: Place, at: int) -> Place:
    """How strongly an element's place speaks for content; ``at`` tells the element from others.

    Boilerplate holds for all within, up to a <main>, or an <article> that is
    not a comment or a teaser.
    """
    if tag in ("html", "body"):
        return outer
    names = [{w.lower() for w in WORD.findall(name)} for m in NAMED.finditer(attributes or "")
             for name in (m[1] or m[2] or m[3] or "").split()] if attributes and "=" in attributes else []
    words = set().union(*(n for n in names if not n & STATE))
    if tag == "main" or "main" in words and re.search(r"""\brole\s*=\s*["']?main\b""", attributes, re.I):
        return Place(IN_MAIN)
    if outer.foreign:
        return outer
    if tag in AWAY or tag == "header" and outer.price != IN_MAIN:
        return Place(IN_ASIDE, foreign=tag != "form")
    if aside := words & ASIDE:
        return Place(IN_ASIDE, bool(aside & FOREIGN), at if aside <= LAYOUT else 0)
    if tag == "article" or words & MAIN and outer.price != IN_ASIDE:
        return Place(IN_MAIN)
    return outer


def page_blocks(html: str) -> list[tuple[str, float, int]]:
    """(text, score, parent) of each block in page order; a positive score speaks for content."""
    blocks: list[tuple[str, float, int]] = []
    places: list[Place] = []
    plain: dict[int, float] = defaultdict(float)  # length of the text outside links, by wrapper
    stack = [("", Place(NO_HINT), 0)]
    parts: list[str] = []
    own, linked, in_link, parents, at = stack[0][1], 0, False, 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            share = min(linked / len(text), 1.0)
            blocks.append((text, min(len(text) / 80, 2.5) - 4.0 * share, stack[-1][2]))
            places.append(own)
            plain[own.wrapper] += len(text) * (1 - share)
        parts.clear()
        linked = 0

    for m in TAG.finditer(html):
        if m.start() > at:
            parts.append(html[at:m.start()])
            if in_link:
                linked += m.start() - at
        at = m.end()
        if m[3] is None:
            continue
        tag = m[3].lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not m[2]
            continue
        close()
        if tag == "br":
            continue
        if tag not in CONTAINERS:
            own = stack[-1][1] if m[2] else hint(tag, m[4], stack[-1][1], at)
        elif not m[2]:
            parents += 1
            stack.append((tag, hint(tag, m[4], stack[-1][1], at), parents))
            own = stack[-1][1]
        elif any(tag == s[0] for s in stack):
            while stack.pop()[0] != tag:
                pass
            own = stack[-1][1]
    parts.append(html[at:])
    close()
    half = sum(plain.values()) / 2
    return [(text, looks + (NO_HINT if place.wrapper and plain[place.wrapper] > half else place.price), parent)
            for (text, looks, parent), place in zip(blocks, places)]


def min_cut(scores: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """The cheapest labelling: a node pays its score's size against its sign, an edge if its ends differ.

    Nodes whose score outweighs all their edges take their own side at once
    and pass their edges on to their neighbours' scores. The rest are settled
    by maximum flow, filling all shortest paths at a time.
    """
    around: list[dict[int, float]] = [{} for _ in scores]
    for (a, b), w in edges.items():
        around[a][b] = around[a].get(b, 0.0) + w
        around[b][a] = around[b].get(a, 0.0) + w
    scores, weight = list(scores), [sum(x.values()) for x in around]
    label: list[bool | None] = [None] * len(scores)
    ready = [i for i, s in enumerate(scores) if abs(s) >= weight[i]]
    while ready:
        i = ready.pop()
        if label[i] is not None:
            continue
        label[i] = scores[i] > 0
        for j, w in around[i].items():
            if label[j] is None:
                scores[j] += w if label[i] else -w
                weight[j] -= w
                if abs(scores[j]) >= weight[j]:
                    ready.append(j)
    rest = [i for i, x in enumerate(label) if x is None]
    if not rest:
        return [bool(x) for x in label]

    source, sink = -1, -2
    room: dict[int, dict[int, float]] = defaultdict(lambda: defaultdict(float))
    for i in rest:
        a, b = (source, i) if scores[i] > 0 else (i, sink)
        room[a][b] += abs(scores[i])
        room[b][a] += 0.0
        for j, w in around[i].items():
            if label[j] is None:
                room[i][j] = w
    while True:
        steps, queue = {source: 0}, deque([source])
        while queue:
            i = queue.popleft()
            for j, r in room[i].items():
                if r > LEAST and j not in steps:
                    steps[j] = steps[i] + 1
                    queue.append(j)
        if sink not in steps:
            return [x if x is not None else i in steps for i, x in enumerate(label)]
        # Fill all shortest paths before looking for longer ones; an arc that leads nowhere is tried once.
        arcs = {i: list(room[i]) for i in steps}
        path = [source]
        while path:
            i = path[-1]
            if i == sink:
                flow = min(room[a][b] for a, b in pairwise(path))
                for a, b in pairwise(path):
                    room[a][b] -= flow
                    room[b][a] += flow
                full = next(n for n, (a, b) in enumerate(pairwise(path), 1) if room[a][b] <= LEAST)
                del path[full:]
                continue
            while arcs[i] and not (room[i][arcs[i][-1]] > LEAST and steps.get(arcs[i][-1]) == steps[i] + 1):
                arcs[i].pop()
            if arcs[i]:
                path.append(arcs[i][-1])
            else:
                path.pop()
                if path:
                    arcs[path[-1]].pop()


def main_text(html: str | None) -> str:
    """The blocks labelled content, in page order, joined by blanks."""
    blocks = page_blocks(html or "")
    edges: dict[tuple[int, int], float] = defaultdict(float)
    latest: dict[int, int] = {}
    for i, (_, _, parent) in enumerate(blocks):
        if i:
            edges[i - 1, i] += NEXT_TO
        if parent in latest:
            edges[latest[parent], i] += SAME_PARENT
        latest[parent] = i
    content = min_cut([score for _, score, _ in blocks], edges)
    return " ".join(text for (text, _, _), keep in zip(blocks, content) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: no menus, headers, footers, sidebars, notices, adverts, forms or comments.

    Returns page_id, url, text and n_chars (code points), one row per input
    row. Character references are decoded and white space within a block is
    one blank. A null or empty page, or one without main text, gives an empty
    text. Other columns are ignored.
    """
    def run(batches):
        for batch in batches:
            ids, urls, pages = columns(batch, "page_id", "url", "html")
            for lo, hi in slices([p or "" for p in pages]):
                texts = [main_text(p) for p in pages[lo:hi]]
                yield pa.RecordBatch.from_pydict({
                    "page_id": pa.array(ids[lo:hi], pa.int64()), "url": pa.array(urls[lo:hi], pa.string()),
                    "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
