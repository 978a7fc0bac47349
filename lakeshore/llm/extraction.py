"""Main text of web pages by wrapper induction.

Pages of one host come from a few templates. The block elements of a page form
a tree, in which alike siblings (paragraphs, headings, list items) are one node.
The trees of a host's pages are aligned by simple tree matching, which pairs as
many nodes with equal names as their order allows, and merged to one wrapper.
Its nodes show what differs between pages and what is always the same:

* constant nodes are template; within marked articles, where a heading can be the
  same in all, only those made of links are;
* of the slots that vary, those that menus, adverts, forms, comments and the like
  fill are told by their names and by how much of their text is links. An element
  that holds most of a page's text is not told by its name: it can be a layout
  "with sidebar", or a form around the whole page. Nor is a part of a marked article
  whose name only has such a word in it, as "related-work" has, unless it is links;
* the other slots are content. If a page marks its article, its content lies there.

Each page is then aligned with the wrapper of its host and gives the blocks in
content slots, whole and in order.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.tasks import free_name, saved
from lakeshore.llm.url_lists import url_host
from lakeshore.llm.words import text_slices
from lakeshore.sources.tables import read_table

# Copies of one page are no evidence that a text is the same on all pages.
CONSTANT_PAGES = 2
# Wrappers of this many characters in all are sent to every task.
BROADCAST_CHARS = 32 << 20
# Elements below this depth belong to the one above them, if not told by their names.
MAX_DEPTH = 60
# After so many siblings, the others are known by their tags and boilerplate names only.
MAX_SIBLINGS = 64
# Parts that wrappers of one host are merged in first.
PARTS = 16

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
    "nobr picture q s samp small source span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style title textarea noscript template iframe svg object".split())
BOILERPLATE_TAGS = frozenset("nav footer aside head button select menu dialog".split())
ARTICLE = frozenset("article main".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disclaimer disqus footer form gdpr login masthead menu menus modal nav "
    "navbar navigation newsletter notice notices pagination pager popup promo promotion promoted "
    "related respond search share sharing sidebar signup skip social sponsor sponsored subscribe "
    "subscription toolbar topbar widget widgets".split())
# Words that say nothing of what an element is for: "ad-box" is an advert.
PLAIN_NAMES = frozenset(
    "area bar block body bottom box button buttons container content count has header holder id inner "
    "is item items js left link links list main module outer page panel post right section site slot "
    "text top unit wrap wrapper zone".split())
# Comments can be longer than what they are about.
COMMENT_NAMES = frozenset("comment comments disqus respond".split())
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)"""
    r"""((?:[^<>"']|"[^"<]*"|'[^'<]*')*+|[^>]*)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# An element of these ends an open one of the same group before it.
SIBLINGS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th",
            "th": "td th", "option": "option"}
HOLDERS = frozenset("ul ol dl table tbody thead select".split())
TEXTS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd tr td th blockquote pre hr".split())


@lru_cache(maxsize=65536)
def names_in(given: str) -> tuple[str, ...]:
    """Words in an element's class, id and role. Those of boilerplate get a ``~`` if other
    words with them name a subject, as in "related-work"."""
    found: set[str] = set()
    for name in given.split():
        words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", name).lower()))
        subject = words - BOILERPLATE_NAMES - PLAIN_NAMES
        found |= {f"~{w}" if subject and w in BOILERPLATE_NAMES - COMMENT_NAMES else w for w in words}
    return tuple(sorted(found))


class Page:
    """Block elements and text blocks of a page.

    ``tree`` is ``[label, children]`` from the root down, ``blocks`` has the
    number of its node (in the order of the tree), its text and how many of its
    characters are links, for each block in page order. An element of text is known by
    its tag and boilerplate names only and shares the node of its like in the same
    parent, so a tree stays narrow however many blocks the page has.
    """

    def __init__(self, html: str) -> None:
        self.labels, self.children = ["html"], [[]]
        self.found: list[tuple[int, str, int]] = []
        self._open: list[tuple[str, int]] = [("html", 0)]
        self._text: list[str] = []
        self._link = self._in_link = 0
        at = 0
        for tag in iter(lambda: TAG.search(html, at), None):
            self._add(html[at:tag.start()])
            at = tag.end()
            if tag[2]:
                name = tag[2].lower()
                if name in UNSEEN and not tag[1] and not tag[3].endswith("/"):
                    end = re.compile(f"</{re.escape(name)}", re.I).search(html, at)
                    at = end.start() if end else len(html)
                self._tag(name, bool(tag[1]), tag[3])
            if at >= len(html):
                break
        self._add(html[at:])
        self._end_block()
        order: list[int] = []
        self.tree = self._ordered(0, order)
        place = {node: i for i, node in enumerate(order)}
        self.blocks = [(place[node], text, links) for node, text, links in self.found]

    def _ordered(self, node: int, order: list[int]) -> list:
        order.append(node)
        return [self.labels[node], [self._ordered(c, order) for c in self.children[node]]]

    def _add(self, text: str) -> None:
        if text:
            text = unescape(text)
            self._text.append(text)
            self._link += len(text) if self._in_link else 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        node = self._open[-1][1]
        if text and node >= 0:
            self.found.append((node, text, min(self._link, len(text))))
        self._text, self._link = [], 0

    def _close(self, names: str, within: frozenset[str] = frozenset()) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] in names.split():
                del self._open[i:]
                return
            if self._open[i][0] in within:
                return

    def _tag(self, name: str, ends: bool, attributes: str) -> None:
        if name in INLINE:
            if name == "a":
                self._in_link = int(not ends)
            elif name == "br":
                self._text.append(" ")
            return
        self._end_block()
        self._in_link = 0
        if ends:
            self._close(name)
            return
        if self._open[-1][0] == "p":
            self._open.pop()
        if name in SIBLINGS:
            self._close(SIBLINGS[name], HOLDERS)
        if name in EMPTY or name in UNSEEN or name == "html":
            return
        parent = self._open[-1][1]
        given = names_in(" ".join(a or b or c for a, b, c in NAMES.findall(attributes))) if attributes else ()
        if parent < 0 or len(self._open) >= MAX_DEPTH:
            label = " ".join([name, *given])
            hidden = surrounds_by_tag(label, True) or surrounds_by_name(label, True)
            self._open.append((name, -1 if hidden else parent))
            return
        siblings = self.children[parent]
        alike = siblings[-1:]
        if name in TEXTS or len(siblings) >= MAX_SIBLINGS:
            given = [w for w in given if w.removeprefix("~") in BOILERPLATE_NAMES]
            alike = siblings
        label = " ".join([name, *given])
        node = next((n for n in alike if self.labels[n] == label), len(self.labels))
        if node == len(self.labels):
            self.labels.append(label)
            self.children.append([])
            siblings.append(node)
        self._open.append((name, node))


def match(a: list, b: list) -> tuple[int, list[tuple[int, int, list]]]:
    """Simple tree matching of two nodes with equal labels: how many nodes pair
    up, and the pairs of their children, each with its own pairs."""
    rows, columns = a[1], b[1]
    inner = {(i, j): match(x, y) for i, x in enumerate(rows) for j, y in enumerate(columns)
             if x[0] == y[0]}
    best = [[0] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    for i in range(len(rows) - 1, -1, -1):
        for j in range(len(columns) - 1, -1, -1):
            best[i][j] = max(best[i + 1][j], best[i][j + 1], best[i + 1][j + 1] + (
                inner[i, j][0] if (i, j) in inner else 0))
    pairs, i, j = [], 0, 0
    while i < len(rows) and j < len(columns):
        if (i, j) in inner and best[i][j] == best[i + 1][j + 1] + inner[i, j][0]:
            pairs.append((i, j, inner[i, j][1]))
            i, j = i + 1, j + 1
        elif best[i][j] == best[i + 1][j]:
            i += 1
        else:
            j += 1
    return 1 + best[0][0], pairs


# What a wrapper knows of each node: the smallest CONSTANT_PAGES checksums of
# different pages with text in it, the smallest and the largest checksum of that
# text, its characters, and those in links.
NOTHING = ((), 1 << 32, -1, 0, 0)


def _both(a: tuple, b: tuple) -> tuple:
    pages = a[0] if a[0] == b[0] else sorted({*a[0], *b[0]})[:CONSTANT_PAGES]
    return pages, min(a[1], b[1]), max(a[2], b[2]), a[3] + b[3], a[4] + b[4]


def _with_facts(tree: list, facts: Iterator[tuple]) -> list:
    """``[label, children, facts]`` out of a tree and facts in its order."""
    own = tuple(next(facts))
    return [tree[0], [_with_facts(c, facts) for c in tree[1]], own]


def merge(a: list, b: list, pairs: list | None = None) -> list:
    """The wrapper of the pages behind two wrappers, aligned by tree matching."""
    pairs = match(a, b)[1] if pairs is None else pairs
    children, i, j = [], 0, 0
    for x, y, below in [*pairs, (len(a[1]), len(b[1]), None)]:
        children += a[1][i:x] + b[1][j:y]
        if below is not None:
            children.append(merge(a[1][x], b[1][y], below))
        i, j = x + 1, y + 1
    return [a[0], children, _both(a[2], b[2])]


def page_facts(page: Page, n_nodes: int) -> list[tuple]:
    texts: list[list[str]] = [[] for _ in range(n_nodes)]
    links = [0] * n_nodes
    for node, text, linked in page.blocks:
        texts[node].append(text)
        links[node] += linked
    content = "\n".join(text for _, text, _ in page.blocks).encode("utf-8", "replace")
    own = [int.from_bytes(blake2b(content, digest_size=8).digest())]
    return [(own, (c := crc32("\n".join(t).encode("utf-8", "replace"))), c, sum(map(len, t)), k)
            if t else NOTHING for t, k in zip(texts, links)]


def surrounds_by_tag(label: str, in_article: bool) -> bool:
    """Whether an element's tag is for what surrounds articles. The header of an
    article holds its title."""
    tag = label.split()[0]
    return tag in BOILERPLATE_TAGS or tag == "header" and not in_article


def surrounds_by_name(label: str, in_article: bool) -> bool:
    """Whether an element's class, id or role names something that surrounds
    articles, or it is a form."""
    tag, *names = label.split()
    if tag in ARTICLE or tag in ("body", "html"):
        return False
    return (tag == "form" or "header" in names and not in_article
            or not BOILERPLATE_NAMES.isdisjoint(names))


def text_slots(wrapper: list) -> list:
    """``[label, children, slot]``: what text the nodes of a wrapper hold: 0 for
    template and menus, 2 if it varies between pages, else 1."""
    def varies(node: list) -> bool:
        return node[2][1] < node[2][2] or any(map(varies, node[1]))

    def is_prose(node: list) -> bool:
        """Paragraphs and headings that vary: what stands beside them belongs to them."""
        low, high, chars, links = node[2][1:]
        return node[0].split()[0] in TEXTS and low < high and links <= 0.6 * chars

    def slots(node: list, in_article: bool, changing: bool) -> list:
        label, children, (pages, low, high, chars, links) = node
        if label.split()[0] in ARTICLE or any(map(is_prose, children)):
            in_article, changing = True, varies(node)
        constant = low == high and changing and len(pages) >= CONSTANT_PAGES
        menu = links > 0.6 * chars
        template = constant and menu if in_article else constant or menu
        return [label, [slots(c, in_article, changing) for c in children],
                0 if template else 1 + (low < high)]

    return slots(wrapper, False, varies(wrapper))


def may_surround(label: str, in_article: bool) -> bool:
    """Whether boilerplate and a subject share an element's name."""
    return " ~" in label and not surrounds_by_name(label, in_article)


class Place(NamedTuple):
    """Where a node of a page is: its slot in the wrapper (0 also below tags that
    surround articles), whether it is in a marked article or in comments, the
    elements around it whose names are those of boilerplate, and those that are
    boilerplate if they are links."""

    slot: int
    in_article: bool
    in_comments: bool
    named: frozenset[int]
    unsure: frozenset[int]


@lru_cache(maxsize=4096)
def _places(wrapper: str, tree: str) -> tuple[Place, ...]:
    """The place of each node of a page's tree."""
    found: list[Place] = []

    def walk(node: list, slot: list, pairs: list, around: Place) -> None:
        tag, *names = node[0].split()
        if tag == "main":  # by its definition, not a part of what is around it
            around = Place(1, True, False, frozenset(), frozenset())
        in_article = around.in_article or tag in ARTICLE
        # Outside marked articles, one word of boilerplate is enough.
        maybe = may_surround(node[0], in_article)
        told = surrounds_by_name(node[0], in_article) or maybe and not in_article
        named = around.named | ({len(found)} if told else set())
        unsure = around.unsure | ({len(found)} if maybe and in_article else set())
        shown = around.slot and not surrounds_by_tag(node[0], in_article)
        in_comments = around.in_comments or not COMMENT_NAMES.isdisjoint(names) and len(found) in named
        found.append(Place(slot[2] if shown else 0, in_article, in_comments, named, unsure))
        here = Place(int(shown), in_article, in_comments, named, unsure)
        at = {j: (slot[1][i], below) for i, j, below in pairs}
        for j, child in enumerate(node[1]):
            walk(child, *(at.get(j) or (["", [], 0], [])), here)

    slots, page = json.loads(wrapper), json.loads(tree)
    walk(page, slots, match(slots, page)[1], Place(1, False, False, frozenset(), frozenset()))
    return tuple(found)


def _with_most_text(blocks: list[tuple[Place, int, str]]) -> set[int]:
    """The named elements that hold over half of the text of ``blocks``. Text that
    varies counts, without comments; if there is none, all does."""
    blocks = [b for b in blocks if b[0].slot == 2] or blocks
    blocks = [b for b in blocks if not b[0].in_comments] or blocks
    held: dict[int, int] = {}
    for place, size, _ in blocks:
        for element in place.named:
            held[element] = held.get(element, 0) + size
    total = sum(size for _, size, _ in blocks)
    return {element for element, size in held.items() if 2 * size > total}


def _of_links(blocks: list[tuple[Place, int, str]]) -> set[int]:
    """The unsure elements that are links for the greater part."""
    plain: dict[int, int] = {}
    for place, size, text in blocks:
        for element in place.unsure:
            plain[element] = plain.get(element, 0) + 2 * size - len(text)
    return {element for element, more in plain.items() if more < 0}


def main_text(html: str, wrapper: str) -> str:
    """Content blocks of a page, one line each: those of its marked articles, or
    of all content slots if it has no text in such an article."""
    page = Page(html)
    places = _places(wrapper, json.dumps(page.tree))
    blocks = [(places[node], len(text) - links, text) for node, text, links in page.blocks
              if places[node].slot]
    if links := _of_links(blocks):
        blocks = [(p._replace(named=p.named | p.unsure & links), size, text) for p, size, text in blocks]
    around = _with_most_text(blocks)
    # Marked articles in a named element are teasers if there is more text elsewhere.
    marked = [b for b in blocks if b[0].in_article]
    loose = sum(size for place, size, _ in blocks if not place.in_article and place.named <= around)
    if not loose or sum(size for place, size, _ in marked if not place.in_comments) > loose:
        around |= _with_most_text(marked)
    kept = [b for b in blocks if b[0].named <= around]
    return "\n".join(text for _, _, text in [b for b in kept if b[0].in_article] or kept)


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` from all pages (``host``, ``html``).

    Every task merges pages with equal trees before anything is sent, so a host
    of any size sends a row for each task and tree. Its trees are merged in ``PARTS``
    parts, then these.
    """
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str], list[tuple]] = {}
        for batch in batches:
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                page = Page(html)
                tree = json.dumps(page.tree)
                own = page_facts(page, tree.count("[") // 2)
                known = seen.get((host, tree))
                seen[host, tree] = list(map(_both, known, own)) if known else own
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array([h for h, _ in seen]), pa.array([t for _, t in seen]),
                 pa.array(map(json.dumps, seen.values()))], ["host", "tree", "facts"])

    def induce(ends: bool):
        """A function that merges the rows of each host, in their order."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wrappers: dict[tuple, list] = {}
            for batch in batches:
                for host, part, tree, facts in zip(*(c.to_pylist() for c in batch.columns)):
                    own = json.loads(tree)
                    own = _with_facts(own, iter(json.loads(facts))) if facts else own
                    key = (host, None if ends else part)
                    wrappers[key] = merge(wrappers[key], own) if key in wrappers else own
            if wrappers:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([h for h, _ in wrappers]), pa.array([p for _, p in wrappers], pa.int32()),
                     pa.array([json.dumps(text_slots(w) if ends else w) for w in wrappers.values()]),
                     pa.nulls(len(wrappers), pa.string())], ["host", "part", "tree", "facts"])
        return run

    # Trees are dealt by what they are, so the result doesn't depend on the tasks.
    schema = "host string, part int, tree string, facts string"
    part = F.pmod(F.xxhash64("tree"), F.lit(PARTS)).cast("int").alias("part")
    parts = (pages.mapInArrow(profile, "host string, tree string, facts string")
             .select("host", part, "tree", "facts")
             .repartition("host", "part").sortWithinPartitions("host", "part", "tree", "facts")
             .mapInArrow(induce(ends=False), schema))
    return (parts.repartition("host").sortWithinPartitions("host", "part")
            .mapInArrow(induce(ends=True), schema).select("host", F.col("tree").alias("wrapper")))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Add ``text`` (empty if there is none) and ``n_chars`` to ``pages`` and drop
    the html. A null page counts as empty; pages without a host share a wrapper."""
    host, html = free_name(pages, "host"), free_name(pages, "page")
    rows = pages.withColumns({host: F.coalesce(url_host(F.col(url_col)), F.lit("")),
                              html: F.coalesce(F.col(html_col), F.lit(""))})
    rows = rows.drop(html_col, *[c for c in pages.columns if c.lower() in ("text", "n_chars")])
    wrappers = saved(induce_wrappers(rows.select(F.col(host).alias("host"), F.col(html).alias("html"))))
    size = wrappers.agg(F.sum(F.length("wrapper"))).first()[0] or 0
    own = wrappers.select(F.col("host").alias(host), F.col("wrapper").alias("text"))
    joined = rows.join(F.broadcast(own) if size <= BROADCAST_CHARS else own, host)
    kept = [f for f in joined.schema if f.name not in (host, html, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, html):
                texts = [main_text(h, w) for h, w in zip(
                    part.column(html).to_pylist(), part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in kept), pa.array(texts, pa.string()),
                     pa.array(map(len, texts), pa.int64())],
                    [*(f.name for f in kept), "text", "n_chars"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept),
                        "text string", "n_chars long"])
    return joined.mapInArrow(run, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
