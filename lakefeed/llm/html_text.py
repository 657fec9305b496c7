"""Main text of web pages by composite text density.

Each element of a page has a density: characters per tag, lowered by the share of characters inside
links. The element whose children's densities have the largest sum holds the main text. Titles and further
sections may stand beside it, so the choice then moves up, to the end of its article or else to the body, and takes
in neighbours that are at least as dense as the thinnest element on the way, or that are prose without many links.
Other neighbours, such as unmarked lists of links, stay out. What a page marks as no part of the text (menus,
adverts, forms, reader comments and the like) takes no part in any of this, unless it wraps the text:
forms often hold whole pages, and "has-sidebar" marks what stands beside a sidebar.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

# Elements that never hold main text.
ASIDE = frozenset("""head script style noscript template nav footer aside form button select textarea iframe object
svg canvas audio video dialog menu""".split())
# Elements that begin and end a block of text; all others belong to the text around them.
BLOCKS = ASIDE | frozenset("""html body main article section header div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table
caption thead tbody tfoot tr td th blockquote pre figure figcaption address details summary hr fieldset""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id or role that mark an element as no part of the main text.
MARKS = frozenset("""ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice alert
comment comments disqus sidebar menu nav navbar navigation breadcrumb breadcrumbs masthead header footer contentinfo
complementary search share sharing social related recommended newsletter subscribe signup popup modal dialog
pagination""".split())
# Those for what a page adds to its text, which is often longer than the text.
ADDED = frozenset("""ad ads advert adverts advertisement sponsored cookie cookies consent comment comments disqus related
recommended""".split())
# Which open elements a start tag closes when their end tags were left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# A tag that the end of the page cuts off.
CUT_TAG = re.compile(r"<[A-Za-z/!][^<>]*\Z")
HOLDERS = frozenset(("html", "body", "main", "article"))
# Elements that authors put text into.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure".split())


class _Node:
    __slots__ = ("tag", "parent", "children", "chars", "link_chars", "tags", "link_tags", "density")

    def __init__(self, tag: str, parent: _Node | None):
        self.tag, self.parent, self.children = tag, parent, []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = 0.0


class _Mark:
    """An element marked as no main text, with what it holds."""

    __slots__ = ("number", "outer", "added", "inside", "before", "chars", "article")

    def __init__(self, number: int, outer: bool, added: bool, inside: bool, before: int):
        self.number, self.outer, self.added, self.inside, self.before = number, outer, added, inside, before
        self.chars, self.article = 0, False


def _marks(attrs: list[tuple[str, str | None]]) -> set[str]:
    return {w for k, v in attrs if v and k in ("class", "id", "role") for w in re.split(r"[^a-z0-9]+", v.lower()) if w in MARKS}


class _Page(HTMLParser):
    """Block elements of a page as a tree whose leaves are blocks of text.

    Marked elements are left out, except those whose start tags have the numbers ``kept``."""

    def __init__(self, kept: set[int]):
        super().__init__(convert_charrefs=True)
        self.kept = kept
        self.root = self.node = _Node("body", None)
        self.open: list[tuple[str, _Node, _Mark | None]] = []  # open elements, each with the node it was opened in
        self.counts: Counter[str] = Counter()  # how many of each tag are open
        self.open_blocks: list[int] = []  # where blocks stand in ``open``
        self.open_marks: list[_Mark] = []
        self.skipped: int | None = None  # where in ``open`` an element without main text stands
        self.silent: int | None = None  # the same for one that cannot hold any
        self.text: list[str] = []
        self.marks: list[_Mark] = []
        self.number = self.seen = self.plain = 0  # start tags; characters; characters outside marked elements
        self.article = False  # whether an article outside marked elements has text

    def end_block(self) -> None:
        if block := " ".join("".join(self.text).split()):
            self.node.children.append(block)
        self.text = []

    def close_from(self, i: int) -> None:
        self.node = self.open[i][1]
        for tag, _, mark in self.open[i:]:
            self.counts[tag] -= 1
            if mark:
                mark.chars = self.seen - mark.before
                self.open_marks.pop()
        del self.open[i:]
        while self.open_blocks and self.open_blocks[-1] >= i:
            self.open_blocks.pop()
        if self.skipped is not None and i <= self.skipped:
            self.skipped = None
        if self.silent is not None and i <= self.silent:
            self.silent = None

    def close_left_open(self, tag: str) -> None:
        closed = CLOSES.get(tag, {"p"})
        for i in reversed(self.open_blocks):
            if self.open[i][0] in closed:
                if self.skipped is not None and i <= self.skipped:
                    self.end_block()
                return self.close_from(i)
            if self.open[i][0] != "p":
                return None
        return None

    def never_main_text(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ASIDE and tag != "form" or any(k == "hidden" or (k, v) == ("aria-hidden", "true") for k, v in attrs):
            return True
        if tag == "form":  # a form may hold a page, but no part of an article
            return self.in_article()
        return tag == "header" and not self.counts["article"]  # an article's own header holds its title

    def in_article(self) -> bool:
        return self.counts["main"] + self.counts["article"] > 0

    def handle_starttag(self, tag, attrs):
        self.number += 1
        if tag in BLOCKS:
            if self.skipped is None:
                self.end_block()
            self.close_left_open(tag)
        if self.skipped is None:
            if tag == "br":
                self.text.append(" ")
            self.node.tags += 1
            self.node.link_tags += tag == "a"
        if tag in VOID:
            return
        self.open.append((tag, self.node, None))
        self.counts[tag] += 1
        if tag in BLOCKS:
            self.open_blocks.append(len(self.open) - 1)
        if self.silent is not None:
            return
        if self.never_main_text(tag, attrs):
            self.silent = len(self.open) - 1
            if self.skipped is None:
                self.skipped = self.silent
            return
        marks = _marks(attrs)
        if tag in ("main", "article") and self.skipped is not None and not marks:
            for mark in reversed(self.open_marks):
                if mark.article:
                    break
                mark.article = True
        added = tag == "article" and not ADDED.isdisjoint(marks)  # such as a reader's comment
        if (tag == "form" or added or marks and tag not in HOLDERS and tag != "header") and self.number not in self.kept:
            mark = _Mark(self.number, self.skipped is None, not ADDED.isdisjoint(marks), self.in_article(), self.seen)
            self.marks.append(mark)
            self.open_marks.append(mark)
            self.open[-1] = tag, self.node, mark
            if self.skipped is None:
                self.skipped = len(self.open) - 1
        elif self.skipped is None and tag in BLOCKS:
            self.node = _Node(tag, self.node)
            self.node.parent.children.append(self.node)

    def handle_endtag(self, tag):
        if not self.counts[tag]:
            return
        if tag not in BLOCKS and self.skipped is None and self.open_blocks:
            inside = self.open_blocks[-1] + 1  # an inline element does not end the blocks inside it
            i = next((i for i in range(len(self.open) - 1, inside - 1, -1) if self.open[i][0] == tag), None)
            if i is None:
                return
        else:
            i = next(i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag)
        if self.skipped is not None:
            if i > self.skipped:
                node = self.node
                self.close_from(i)
                self.node = node
                return
            self.skipped = self.silent = None
        if tag in BLOCKS:
            self.end_block()
        elif self.open_blocks and self.open_blocks[-1] > i:
            return
        self.close_from(i)

    def handle_data(self, data):
        if self.silent is not None:
            return
        chars = len(data.strip())
        self.seen += chars
        if self.skipped is None:
            self.plain += chars
            self.text.append(data)
            self.node.chars += chars
            self.article = self.article or chars > 0 and self.in_article()
            if self.counts["a"]:
                self.node.link_chars += chars

    def wrappers(self) -> set[int]:
        """Numbers of marked elements that wrap main text: the only article, or more text than stands outside marks."""
        best = max((m for m in self.marks if m.outer and m.chars), default=None,
                   key=lambda m: (m.article and not self.article, not m.added, m.inside or not self.article, m.chars))
        if best is None:
            return set()
        most = best.chars > self.plain and (best.inside or not self.article) and not (best.added and self.plain)
        if not (most or best.article and not self.article):
            return set()
        half = (self.plain + best.chars) / 2  # an element inside with more than this would be next
        return {best.number} | {
            m.number for m in self.marks if m.number > best.number and m.chars > half
            and (not m.added or not self.plain and m.chars == best.chars)}


def _read(html: str) -> _Page:
    kept: set[int] = set()
    while True:
        page = _Page(kept)
        page.feed(html)
        page.close()
        page.end_block()
        if page.open:
            page.close_from(0)
        if not (more := page.wrappers()):
            return page
        kept |= more


def _nodes(root: _Node) -> list[_Node]:
    """All nodes, each before its children."""
    out = [root]
    for node in out:
        out += [c for c in node.children if isinstance(c, _Node)]
    return out


def _density(node: _Node, link_share: float) -> float:
    """Characters per tag, on a logarithmic scale whose base grows with the share of linked characters."""
    if not node.chars:
        return 0.0
    plain = max(node.chars - node.link_chars, 1)
    base = math.log(node.chars / plain * node.link_chars + link_share * node.chars + math.e)
    inside = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
    return node.chars / max(node.tags, 1) * math.log(max(inside, 1)) / math.log(max(base, 1.01))


def _outer_article(node: _Node) -> _Node | None:
    """The nearest article around a node."""
    while (node := node.parent) and node.tag != "article":
        pass
    return node


def _is_prose(node: _Node) -> bool:
    """Whether an element holds paragraphs, titles or the like, and at most half of its text is links."""
    return 2 * node.link_chars <= node.chars and any(n.tag in PROSE for n in _nodes(node))


def main_text(html: str) -> str:
    """The main text of a page: its blocks in page order, one to a line."""
    page = _read(CUT_TAG.sub("", html))
    nodes = _nodes(page.root)
    for node in reversed(nodes[1:]):
        for name in ("chars", "link_chars", "tags", "link_tags"):
            setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name))
    share = page.root.link_chars / max(page.root.chars, 1)
    for node in nodes:
        node.density = _density(node, share)
    inner = {id(n): sum(c.density for c in n.children if isinstance(c, _Node)) for n in nodes}
    best = max(nodes, key=lambda n: inner[id(n)])
    articles = [n for n in nodes if n.tag == "article" and n.chars]
    if len(articles) == 1 and _outer_article(best) is None:  # elements around the only article are as dense as it is
        best = articles[0]
    path = [best]
    while path[-1].parent and path[-1].tag != "article":
        path.append(path[-1].parent)
    while outer := _outer_article(path[-1]):  # an article within an article is a part of it
        path.append(outer)
    threshold = min((n.density for n in path if n.density), default=0.0)
    way, chosen = {id(n) for n in path}, path[-1]
    blocks, rest = [], [(chosen, chosen.tag == "article")]
    while rest:
        node, whole = rest.pop()
        if isinstance(node, str):
            blocks.append(node)
            continue
        whole = whole or node is best or id(node) not in way
        rest += [(c, whole) for c in reversed(node.children)
                 if whole or isinstance(c, str) or id(c) in way or c.density >= threshold or _is_prose(c)]
    return "\n".join(blocks)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch.column("html")]
        yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"),
                               "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})


def extract_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages (page_id, url, html, ...)``: ``(page_id, url, text, n_chars)``.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by line feeds. A null, empty or textless page gives an empty text. Broken markup is read
    as far as it goes. Repeated rows and null ids stay as they are."""
    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")
