"""The main text of web pages by a minimum cut.

A page falls into blocks of text.  A linear classifier gives each block
evidence for being main text (where it stands, how long it is) or boilerplate
(menus, adverts, comments, links).  That evidence becomes the capacity of an
edge to one of two terminals; blocks next to each other, in the page or in its
element tree, are tied by edges too.  The minimum cut is the labelling that
contradicts evidence and ties the least.
"""

from __future__ import annotations

import re
import sys
from collections import Counter, deque
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

#: Elements whose content is never shown as text.  Formulas are; only the annotations in them are not.
UNSEEN = (
    "script|style|noscript|template|title|textarea|select|iframe|object|svg|canvas|audio|video|"
    "annotation|annotation-xml"
)

_UNSEEN = rf"<!--.*?(?:-->|\Z)|<({UNSEEN})(?![\w:-])[^>]*+(?:(?<=/)>|>.*?(?:</\1\s*>|\Z)|\Z)"
_TAG = r"""|<(/?)([a-z][a-z0-9:-]*)(%s)|<[!?/][^>]*(?:>|\Z)"""
#: Markup whose last group is ">", or something else where a quote is left open up to the end of the page.
MARKUP = re.compile(_UNSEEN + _TAG % r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+)(>|["']|\Z""", re.S | re.I)
#: Markup after such a place: a tag ends at the next bracket.
LOOSE_MARKUP = re.compile(_UNSEEN + _TAG % r"[^<>]*+)(>|(?=<)|\Z", re.S | re.I)

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol "
    "option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that end an open element of the same kind, and those without content.
REPEATED, EMPTY = frozenset("p li dt dd tr td th option".split()), frozenset(["hr"])

BOILERPLATE_TAGS = frozenset("nav footer aside form menu dialog button fieldset label legend option".split())
MAIN_TAGS = frozenset(["article", "main"])
#: Elements that hold the whole page; their names describe its layout.
PAGE_TAGS = frozenset(["html", "body"])
#: Words of class, id and role attributes that name boilerplate or main text.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adslot alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disqus footer form gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice notices notification overlay pager pagination "
    "popup promo promotion recommended related replies reply respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe subscription toolbar widget".split()
)
MAIN_WORDS = frozenset("article body content entry main post story text".split())
#: Tags of plain text, and the words above that name its subject when they stand on one within main text.
TEXT_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
SUBJECTS = frozenset(
    "alert complementary consent cookie cookies discussion login menu navigation notice notices notification "
    "overlay promotion related replies reply respond search sharing social subscription toolbar".split()
)
#: How the last line of a page begins or ends when it states who owns the page.
OWNER = re.compile(r"\s*(?:©|\(c\)\s|copyright\s+(?:©|\(c\)|\d{4}))|.*\ball rights reserved\W*\Z", re.I | re.S)

#: Evidence by kind; positive speaks for main text.
BOILERPLATE, MAIN, MAIN_NAME, PER_WORD, MOST_WORDS, SENTENCE, LINKS = -12.0, 4.0, 1.0, 0.05, 40, 0.5, -4.0
OWNED = -4.0
#: Strength of the tie between neighbours, divided by one plus their distance in the element tree.
TIE = 1.5

ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


@lru_cache(maxsize=4096)
def _place_evidence(tag: str, attributes: str, inside_main: bool, layout: bool) -> float:
    """What an element says about the text in it; with ``layout``, its names are no sign of boilerplate."""
    found = MAIN if tag in MAIN_TAGS else 0.0
    names = set(re.findall("[a-z]+", " ".join(v for _, v in ATTRIBUTE.findall(attributes)).lower()))
    if tag in PAGE_TAGS:
        names = set()
    elif layout:
        names -= BOILERPLATE_WORDS | {"header"}
    elif inside_main and tag in TEXT_TAGS:
        names -= SUBJECTS
    elif inside_main and tag == "section":
        names -= {"discussion"}
    if tag in BOILERPLATE_TAGS or names & BOILERPLATE_WORDS or HIDDEN.search(attributes):
        found += BOILERPLATE
    elif (tag == "header" or "header" in names) and not inside_main:
        found += BOILERPLATE
    elif names & MAIN_WORDS:
        found += MAIN_NAME
    return found


def _element_evidence(elements: list[tuple[str, str, int]], texts: list[tuple[int, int]]) -> list[float]:
    """What each element and those around it say about the text in them.

    ``elements`` are (tag, attributes, number of the element around it) from
    number 1 on, ``texts`` the length and element of each block.  Names like
    "right-sidebar" describe the layout, not the text, on a main element and
    all around it.  The same holds for an article, and those beside it, if
    all text that would be left without it is shorter.
    """

    def around(numbers) -> set[int]:
        found = set()
        for i in numbers:
            while i and i not in found:
                found.add(i)
                i = elements[i - 1][2]
        return found

    def weigh(layout: set[int]) -> list[float]:
        total, inside = [0.0], [False]
        for i, (tag, attributes, outer) in enumerate(elements, 1):
            own = _place_evidence(tag, attributes, inside[outer], i in layout)
            total.append(total[outer] + own)
            inside.append(inside[outer] or own > 0)
        return total

    layout = around(i for i, element in enumerate(elements, 1) if element[0] == "main")
    total = weigh(layout)
    lost = [i for i, element in enumerate(elements, 1) if element[0] == "article" and total[i] < 0]
    if lost:
        unnamed = weigh(layout | around(lost))
        within = [0] * (len(elements) + 1)
        for length, element in texts:
            within[element] += length
        for i in range(len(elements), 0, -1):
            within[elements[i - 1][2]] += within[i]
        size = {i: within[i] for i in lost if unnamed[i] >= 0}
        longest = max(size, key=size.get, default=0)
        if longest and size[longest] > sum(length for length, element in texts if total[element] >= 0):
            beside = [i for i in size if elements[i - 1][2] == elements[longest - 1][2]]
            total = weigh(layout | around(beside))
    return total


def _markup(html: str):
    """The matches of all markup in turn.  Every part of the page is looked at twice at most."""
    for m in MARKUP.finditer(html):
        if m[3] and m[5] != ">":
            yield from LOOSE_MARKUP.finditer(html, m.start())
            return
        yield m


def page_blocks(html: str) -> tuple[list[tuple[str, float, int, str]], list[int]]:
    """(text, evidence, element, tag) of every block with text, in page order, and the element around each element.

    ``element`` is the number of the innermost element around the block, a ``tag``.
    Unclosed and stray tags are taken as browsers take them.
    """
    found, pieces, linked, in_link = [], [], 0, False
    stack: list[tuple[str, int]] = [("", 0)]
    open_: Counter[str] = Counter()
    elements: list[tuple[str, str, int]] = []

    def close_block():
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            evidence = PER_WORD * min(MOST_WORDS, text.count(" ") + 1)
            evidence += SENTENCE * (text[-1] in ".!?\"'”»…") + OWNED * bool(len(text) < 200 and OWNER.match(text))
            found.append((text, evidence, stack[-1][1], stack[-1][0], min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    at = 0
    for m in _markup(html):
        if m.start() > at:
            pieces.append(html[at : m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            in_link = not m[2]
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            close_block()
            in_link = False
            if m[2]:
                while open_[tag]:
                    closed = stack.pop()[0]
                    open_[closed] -= 1
                    if closed == tag:
                        break
                continue
            if stack[-1][0] == "p" or stack[-1][0] == tag and tag in REPEATED:
                open_[stack.pop()[0]] -= 1
            if tag not in EMPTY:
                open_[tag] += 1
                elements.append((tag, m[4], stack[-1][1]))
                stack.append((tag, len(elements)))
    pieces.append(html[at:])
    close_block()
    place = _element_evidence(elements, [(len(text), element) for text, _, element, *_ in found])
    parents, blocks = [0, *(outer for _, _, outer in elements)], []
    for i, (text, evidence, element, tag, links) in enumerate(found):
        if tag == "p":  # one linked paragraph is no menu, a row of them is
            links = min(links, max((f[4] for f in (*found[max(i - 1, 0) : i], *found[i + 1 : i + 2])), default=links))
        blocks.append((text, evidence + LINKS * links + place[element], element, tag))
    return blocks, parents


def _ties(blocks: list[tuple[str, float, int, str]], parents: list[int]) -> list[tuple[int, int, float]]:
    """Edges from each block to the one before it and to the last one like it under the same parent."""
    edges, last_in = [], {}
    for i, (_, _, element, tag) in enumerate(blocks):
        before = last_in.get((parents[element], tag))
        if i:
            # Elements are numbered as they open, so the greater number is never around the other.
            a, b, steps = element, blocks[i - 1][2], 0
            while a != b:
                a, b, steps = min(a, b), parents[max(a, b)], steps + 1
            edges.append((i - 1, i, TIE / (1 + steps)))
        if before is not None and before != i - 1:
            edges.append((before, i, TIE))
        last_in[parents[element], tag] = i
    return edges


def minimum_cut(evidence: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each node, whether the minimum cut leaves it with the positive terminal.

    Nodes whose own evidence outweighs all their ties keep its sign in every
    minimum cut; they are settled first and their ties become evidence of
    their neighbours.  The rest is solved by maximum flow (Dinic).
    """
    n, own = len(evidence), list(evidence)
    near: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, w in edges:
        near[a][b] = near[a].get(b, 0.0) + w
        near[b][a] = near[b].get(a, 0.0) + w
    label: list[bool | None] = [None] * n
    waiting = deque(range(n))
    while waiting:
        i = waiting.popleft()
        if label[i] is None and abs(own[i]) > sum(near[i].values()):
            label[i] = own[i] > 0
            for j, w in near[i].items():
                own[j] += w if label[i] else -w
                del near[j][i]
                waiting.append(j)
            near[i] = {}
    rest = [i for i in range(n) if label[i] is None]
    if rest:
        source, sink = n, n + 1
        room: dict[int, dict[int, float]] = {i: dict(near[i]) for i in rest}
        room[source], room[sink] = {}, {}
        for i in rest:
            room[source][i], room[i][source] = max(0.0, own[i]), 0.0
            room[i][sink], room[sink][i] = max(0.0, -own[i]), 0.0
        while True:
            depth, line = {source: 0}, deque([source])
            while line:
                i = line.popleft()
                for j, r in room[i].items():
                    if r > 1e-9 and j not in depth:
                        depth[j] = depth[i] + 1
                        line.append(j)
            if sink not in depth:
                break
            following = {i: iter(list(room[i])) for i in depth}
            path = [source]
            while path:
                i = path[-1]
                if i == sink:
                    steps = list(zip(path, path[1:]))
                    least = min(room[a][b] for a, b in steps)
                    for a, b in steps:
                        room[a][b] -= least
                        room[b][a] += least
                    path = path[: 1 + next(k for k, (a, b) in enumerate(steps) if room[a][b] <= 1e-9)]
                    following[path[-1]] = iter(list(room[path[-1]]))
                    continue
                step = next((j for j in following[i] if room[i][j] > 1e-9 and depth.get(j) == depth[i] + 1), None)
                if step is None:
                    depth[i] = -1
                    path.pop()
                else:
                    path.append(step)
        for i in rest:
            label[i] = i in depth
    return [bool(x) for x in label]


def main_text(html: str | None) -> str:
    """The main text of a page, one line per block; empty for a null or empty page.

    Character references are decoded and white space within a block is one space.
    """
    blocks, parents = page_blocks(html or "")
    kept = minimum_cut([b[1] for b in blocks], _ties(blocks, parents))
    return "\n".join(b[0] for b, keep in zip(blocks, kept) if keep)


def _extract(batches):
    for batch in batches:
        texts = [main_text(html.as_py()) for html in batch.column("html")]
        columns = [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "text", "n_chars"])


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars), one row per row of ``pages``."""
    schema = "page_id long, url string, text string, n_chars long"
    return pages.select("page_id", "url", "html").mapInArrow(_extract, schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
