"""The main text of web pages by composite text density.

An article has many characters per tag and few of them in links; menus and lists
of links are the reverse.  For each node of the page's tree the density is

    C / T * log_b(C / LC * T / LT),   b = ln(C / (C - LC) * LC + LCb / Cb * C + e)

with C characters and T tags in the node, LC and LT of them in links, and Cb and
LCb for the whole body.  The node whose children have the largest sum of densities
is the core of the article.  The lowest density on its path to the body is the
threshold for all other blocks of the page, at any level, that belong to the article
too.  Headings are short and go with the text below them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import compress

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are part of a line; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp "
             "s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is not text of the page.
NO_TEXT = set("head title script style noscript template button select textarea iframe object svg canvas audio video".split())
#: Elements that surround the article, unless they hold it.
OUTSIDE = set("nav header footer aside form dialog menu".split())
#: Classes, ids and roles of menus, adverts, notices and comments, which surround it too.
OUTSIDE_NAMES = set("ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies "
                    "consent gdpr notice alert popup modal overlay menu nav navbar navigation breadcrumb breadcrumbs "
                    "header masthead footer sidebar comment comments respond disqus share sharing social related "
                    "newsletter subscribe signup login widget contentinfo complementary cookie-banner cookie-notice "
                    "cookie-consent site-header site-footer page-footer main-menu main-nav site-nav "
                    "comments-area comment-list related-posts share-buttons social-links ad-container".split())
#: Elements that hold the article itself, whatever they are called.
CORE = {"html", "body", "main", "article"}
#: A paragraph of so many characters without links is always dense enough.
PLAIN_CHARS = 50
#: From so many tags in links on, a block can be a list of links.
LIST_LINKS = 3
#: Blocks that are kept or left out as one.
WHOLE = {"p", "ul", "ol", "dl", "table", "blockquote", "pre"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: What may stand in a page's head; anything else ends it.
IN_HEAD = set("base link meta noscript script style template title".split())
#: Start tags that end an open paragraph are all blocks; these also end their own kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}


class Node:
    __slots__ = ("tag", "parent", "first", "last", "chars", "tags", "link_chars", "link_tags", "density", "total",
                 "prose", "outside")

    def __init__(self, tag: str, parent: Node | None, first: int, outside: bool = False):
        self.tag, self.parent, self.first, self.last = tag, parent, first, first
        self.chars = self.tags = self.link_chars = self.link_tags = self.prose = 0
        self.density = self.total = 0.0
        self.outside = outside


class PageTree(HTMLParser):
    """Nodes in page order, and the text pieces with the number of their block."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.body = self.open = Node("body", None, 0)
        self.nodes, self.pieces, self.block = [self.body], [], 0
        #: How deep the open elements of each tag lie, the nearest last.
        self.depth, self.depths = 0, defaultdict(list)
        self.links = 0
        self.feed(html)
        self.close()
        while self.open is not self.body:
            self.leave()
        self.body.last = len(self.pieces)
        self.settle_outside()
        for node in reversed(self.nodes[1:]):
            if not node.outside:
                for name in ("chars", "tags", "link_chars", "link_tags"):
                    setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name))

    def settle_outside(self) -> None:
        """Leave out what surrounds the article, but nothing that holds it or most of the page's text."""
        for node in reversed(self.nodes):
            node.prose += node.chars - node.link_chars
            if node.tag in NO_TEXT:
                node.prose = 0
            if node.parent is not None:
                node.parent.prose += node.prose
        cores = [n for n in self.nodes if n.tag in ("article", "main")]
        largest = max((n.prose for n in cores), default=0)
        holders = set()
        for node in (n for n in cores if n.prose * 2 > largest):
            while node is not None and node not in holders:
                holders.add(node)
                node = node.parent
        for node in self.nodes[1:]:
            held = node.tag not in NO_TEXT and (node in holders or node.prose * 2 > self.body.prose)
            node.outside = node.parent.outside or node.outside and not held

    def leave(self) -> None:
        node, self.open = self.open, self.open.parent
        self.depths[node.tag].pop()
        self.depth -= 1
        node.last = len(self.pieces)
        self.links -= node.tag == "a"

    def leave_to(self, tags: set[str], stop: set[str]) -> None:
        """Leave the nearest open one of ``tags`` and all within it, if none of ``stop`` is in between."""
        nearest = self.nearest(tags)
        if nearest > self.nearest(stop):
            while self.depth >= nearest:
                self.leave()

    def nearest(self, tags: set[str]) -> int:
        """The depth of the nearest open element of these ``tags``; 0 without any."""
        return max((self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.pieces.append((self.block, " "))
        if self.open.tag == "head" and tag not in IN_HEAD:
            self.leave()
        if tag not in INLINE:
            self.block += 1
            self.leave_to({"p"}, CORE | {"table", "td", "li", "div", "section"})
            if tag in ENDS:
                self.leave_to(ENDS[tag], {"ul", "ol", "dl", "table"})
        if tag in VOID or tag in ("html", "body"):
            self.open.tags += tag in VOID
            return
        names = {w for key, value in attrs if key in ("class", "id", "role") and value for w in value.lower().split()}
        named = tag not in CORE and tag not in HEADINGS and not names.isdisjoint(OUTSIDE_NAMES)
        self.open = Node(tag, self.open, len(self.pieces), named or tag in OUTSIDE or tag in NO_TEXT)
        self.nodes.append(self.open)
        self.depth += 1
        self.depths[tag].append(self.depth)
        self.links += tag == "a"
        self.open.tags += 1
        self.open.link_tags += self.links > 0

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block += 1
        if tag not in VOID:
            self.leave_to({tag}, set() if tag in CORE else CORE)

    def handle_data(self, data: str) -> None:
        size = len("".join(data.split()))
        self.open.chars += size
        self.open.link_chars += size if self.links > 0 else 0
        self.pieces.append((self.block, data))


def weigh(tree: PageTree) -> None:
    """Set each node's density, and the sum of those of the blocks in it."""
    in_links = tree.body.link_chars / max(1, tree.body.chars)
    for node in tree.nodes:
        if not node.outside:
            node.density = density(node.chars, node.tags, node.link_chars, node.link_tags, in_links)
            if node.parent is not None and node.tag not in INLINE:
                node.parent.total += node.density


def density(c: int, t: int, lc: int, lt: int, in_links: float) -> float:
    """The composite density of ``c`` characters and ``t`` tags, ``lc`` and ``lt`` of them in links."""
    if not c:
        return 0.0
    t = max(1, t)
    base = math.log(c / max(1, c - lc) * lc + in_links * c + math.e)
    return c / t * max(0.0, math.log(c / max(1, lc) * t / max(1, lt)) / math.log(max(2.0, base)))


def titles(tree: PageTree, parts: list[Node]) -> list[Node]:
    """The headings, however short, that are followed by a part of the article before the next such heading.

    The part must lie beside the heading or what wraps it; only a title of the first level may stand elsewhere.
    """
    chosen = bytearray(len(tree.pieces))
    for node in parts:
        chosen[node.first:node.last] = b"\1" * (node.last - node.first)
    found, ends = [], {}
    for node in reversed(tree.nodes):
        if node.tag not in HEADINGS or node.outside:
            continue
        around = node.parent
        while around.parent is not None and around.chars == node.chars:
            around = around.parent
        end = min([len(chosen) if node.tag == "h1" else around.last,
                   *(first for tag, first in ends.items() if tag <= node.tag)])
        if chosen.find(1, node.last, end) >= 0:
            found.append(node)
        ends[node.tag] = node.first
    return found


def leave_link_lists(tree: PageTree, least: float, holders: set[Node]) -> None:
    """Leave out thin blocks that consist mostly of links, also within the article.

    Paragraphs, lists, tables and quotes that are not such blocks stay whole.
    """
    whole_to = 0
    for node in tree.nodes:
        if node.outside or node in holders or node.first < whole_to or node.tag in INLINE or node.tag in HEADINGS:
            continue
        if node.density < least and node.link_chars * 2 > node.chars and node.link_tags >= LIST_LINKS:
            node.outside = True
        elif node.tag in WHOLE:
            whole_to = node.last


def article_nodes(tree: PageTree) -> list[Node]:
    """The subtrees that make up the article."""
    weigh(tree)
    best = max(tree.nodes, key=lambda n: n.total)
    if not best.total:
        return [tree.body]
    while best.tag in WHOLE:
        best = best.parent
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    in_links = tree.body.link_chars / max(1, tree.body.chars)
    least = min(density(PLAIN_CHARS, 1, 0, 0, in_links), *(node.density for node in path))
    leave_link_lists(tree, least, set(path))
    holders = set(path[1:])
    parts = [n for n in tree.nodes
             if n is best or n.density >= least and n not in holders and n.tag not in INLINE]
    return parts + titles(tree, parts)


def main_text(html: str | None) -> str:
    """The article's blocks, white space made single, joined by an empty line."""
    if not html:
        return ""
    tree = PageTree(html)
    taken, chosen = set(article_nodes(tree)), bytearray(len(tree.pieces))
    for node in tree.nodes:
        if node in taken or node.outside:
            chosen[node.first:node.last] = bytes([not node.outside]) * (node.last - node.first)
    blocks: dict[int, list[str]] = {}
    for block, piece in compress(tree.pieces, chosen):
        blocks.setdefault(block, []).append(piece)
    texts = (" ".join("".join(pieces).split()) for _, pieces in sorted(blocks.items()))
    return "\n\n".join(text for text in texts if text)


def extracted(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` (the main text) and ``n_chars`` in place of ``html``.

    A null or empty page, or one without text, gives an empty text.  Repeated rows
    give repeated results; earlier columns named text or n_chars are replaced.
    """
    kept = [c for c in pages.columns if c not in ("html", "text", "n_chars")]

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    text = F.pandas_udf(extract, "string")
    return (pages.select(*kept, text(F.col("html").cast("string")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
