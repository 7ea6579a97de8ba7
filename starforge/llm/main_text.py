"""Main text of web pages, found by comparing the pages of each site.

Pages of one host share a template.  Their element trees are merged into a site style tree: a
node is the chain of block elements, with their classes, that leads to it.  Where the contents
of a node, and the sequence of elements below it, hardly differ between pages, the node has little
entropy and belongs to the template; its branch is removed from every page.  Branches that name
themselves as page furniture (``nav``, ``class="cookie-notice"`` ...) go as well, whatever they hold.

Pages are parsed twice, so their source never moves between tasks: once for the statistics, of a few
numbers a page, and once for the text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import stored

BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav
    noscript object ol optgroup option p pre search section select summary svg table tbody td template tfoot th thead
    tr ul""".split())
"""Elements that start a block of their own; all others stand inside a line."""
SKIPPED = frozenset("script style textarea title iframe noembed noframes".split())
"""Elements whose content is not markup, and never text of the page."""
ARTICLE = frozenset(["article", "main"])
OWN_TEXT = frozenset("article main p h1 h2 h3 h4 h5 h6 blockquote pre".split())
"""Elements that stay when they are or stand in an article, however often their text repeats."""
FURNITURE = frozenset("aside button dialog footer form menu nav noscript object search select svg template".split())
FURNITURE_NAMES = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer form gdpr header masthead menu modal nav navbar navigation newsletter notice
    notices pagination pager popup promo promoted promotion recommended related respond search share sharing sidebar
    sidenav signup skip social sponsor sponsored subscribe toolbar topbar widget widgets alert""".split())
"""First or last part of a class, id or role that marks page furniture."""
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
"""Open elements that a start tag ends; every block also ends an open ``p``."""
DEPTH = 64
"""Nesting up to which nodes are told apart; deeper ones count to the branch above them."""

TAG = re.compile(r"""<(?:(!--)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)|[!?/][^>]*+(?:>|\Z))""")
"""A comment's start, or a whole tag; a tag that never ends takes the rest of the page."""
NAMES = re.compile(r"""(?<![^\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
ENDS = {name: re.compile(f"</{name}[\\s/>]", re.I) for name in SKIPPED}


class Node:
    """An open block element: ``path`` names its place in the site style tree, ``children`` the elements below it."""

    __slots__ = "tag", "path", "parent", "depth", "article", "furniture", "children"

    def __init__(self, tag: str, attributes: str, parent: Node | None):
        names = [n.lower() for found in NAMES.findall(attributes) for n in "".join(found).split()] if attributes else []
        self.tag, self.parent, self.depth, self.children = tag, parent, parent.depth + 1 if parent else 0, 0
        label = " ".join([tag, *sorted({re.sub(r"\d+", "0", n) for n in names})])
        self.path = parent.path if self.depth > DEPTH else zlib.crc32(label.encode(), parent.path if parent else 0)
        if parent:
            parent.children = zlib.crc32(tag.encode(), parent.children)
        self.article = tag in ARTICLE or bool(parent and parent.article)
        if tag in ("html", "body", "main"):
            self.furniture = False
        else:
            self.furniture = parent is not None and (parent.furniture or tag in FURNITURE or tag == "header" and not self.article
                                                     or any(_names_furniture(n, self.article) for n in names))


def _names_furniture(name: str, in_article: bool) -> bool:
    parts = re.split(r"[-_]+", name)
    ends = {parts[0], parts[-1]} - ({"header"} if in_article else set())
    return parts[0] not in ("has", "with", "no", "without") and not ends.isdisjoint(FURNITURE_NAMES)


def page_blocks(html: str) -> Iterator[tuple[Node, str]]:
    """The blocks of text on a page, in order, each with the element that holds it.  White space within a
    block is one space; empty blocks are left out.  Damaged markup is read as browsers do: what is
    open at the end of the page ends there, and end tags without a start are ignored."""
    node, at, line = Node("", "", None), 0, []

    def block() -> Iterator[tuple[Node, str]]:
        text = " ".join(unescape("".join(line)).split())
        line.clear()
        if text:
            yield node, text

    while tag := TAG.search(html, at):
        line.append(html[at:tag.start()])
        at = tag.end()
        comment, closing, name, attributes = tag.groups()
        if comment:
            end = html.find("-->", at - 2)
            at = len(html) if end < 0 else end + 3
        elif name:
            name = name.lower()
            if name in SKIPPED:
                if not closing:
                    end = ENDS[name].search(html, at)
                    at = end.start() if end else len(html)
            elif name == "br":
                line.append(" ")
            elif name in BLOCKS:
                yield from block()
                if closing:
                    open_ = node
                    while open_.parent and open_.tag != name:
                        open_ = open_.parent
                    node = open_.parent or node
                else:
                    if node.tag == "p":
                        node = node.parent
                    while node.tag in ENDED_BY.get(name, ()):
                        node = node.parent
                    if name == "hr":
                        continue
                    node = Node(name, attributes, node)
    line.append(html[at:])
    yield from block()


def site_of(url: Column) -> Column:
    """The lower-case host of an address; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def style_nodes(pages: DataFrame) -> DataFrame:
    """``site, path, kind, value`` of every tree node of every page: a checksum of the text below the node
    (kind 0) and one of its sequence of child elements (kind 1).  ``pages`` has site and html."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for site, html in zip(b.column(0), b.column(1)):
                texts, forms = {}, {}
                for node, text in page_blocks(html.as_py() or ""):
                    data = text.encode()
                    while node:
                        if not (node.furniture or node.article and node.tag in OWN_TEXT):
                            texts[node.path] = zlib.crc32(data, texts.get(node.path, 0))
                            forms[node.path] = node.children
                        node = node.parent
                n = len(texts)
                yield pa.RecordBatch.from_arrays([
                    pa.array([site.as_py()] * (2 * n), pa.string()), pa.array([*texts, *forms], pa.int64()),
                    pa.array([0] * n + [1] * n, pa.int32()), pa.array([*texts.values(), *forms.values()], pa.int64())],
                    ["site", "path", "kind", "value"])

    return pages.select("site", "html").mapInArrow(rows, "site string, path long, kind int, value long")


def node_entropy(counts: DataFrame, *node: str) -> DataFrame:
    """``pages`` and ``importance`` of every tree node, from ``times`` of each of its values.

    Entropy is 0 where all pages agree and 1 where all differ.  Values weigh by the square root of
    their pages, so that a group of copied pages does not look like a template.
    """
    weight = F.sqrt("times")
    kinds = counts.groupBy(*node, "kind").agg(F.sum("times").alias("pages"), F.sum(weight).alias("all"),
                                              F.sum(weight * F.log(weight)).alias("logs"))
    entropy = F.when(F.col("pages") > 1, (F.log("all") - F.col("logs") / F.col("all")) / F.log("pages")).otherwise(1.0)
    return kinds.groupBy(*node).agg(F.max("pages").alias("pages"), (1 - F.min(F.when(F.col("kind") == 0, 1 - entropy)) *
                                                                  F.min(F.when(F.col("kind") == 1, 1 - entropy))).alias("importance"))


def template_branches(pages: DataFrame, least: float = 0.7, prior_pages: int = 100, least_pages: int = 20) -> DataFrame:
    """``site, branches``: the tree nodes of each site whose importance is below ``least``.

    ``pages`` has site and html.  A site of few pages says little about its template, so the importance of
    the same node over all sites counts as much as ``prior_pages`` pages of its own.  Nodes found on
    fewer than ``least_pages`` pages of all sites are kept.
    """
    counts = stored(style_nodes(pages).groupBy("site", "path", "kind", "value").agg(F.count("*").alias("times")), "style-tree")
    everywhere = node_entropy(counts.groupBy("path", "kind", "value").agg(F.sum("times").alias("times")), "path")
    both = node_entropy(counts, "site", "path").join(everywhere.toDF("path", "all_pages", "prior"), "path")
    importance = (F.col("importance") * F.col("pages") + F.col("prior") * prior_pages) / (F.col("pages") + prior_pages)
    return both.where((importance < least) & (F.col("all_pages") >= least_pages)) \
        .groupBy("site").agg(F.collect_list("path").alias("branches"))


def text_of_page(html: str, branches: set[int]) -> str:
    """The main text of a page without the ``branches`` of its site's template.  Where something remains
    inside an ``article`` or ``main`` element, that is the text; else all that remains."""
    inside, outside = [], []
    for node, text in page_blocks(html):
        if not node.furniture:
            above = node
            while above and above.path not in branches:
                above = above.parent
            if not above:
                (inside if node.article else outside).append(text)
    return " ".join(inside or outside)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (page_id, url, html).

    ``text`` is the page's article without menus, notices, forms, comments and other furniture, blocks joined
    by a space.  Pages without text, or with null html, have an empty one.  Addresses may be
    null: such pages form a site of their own.  Rows are handled one by one, so repeated ids stay repeated.
    """
    pages = pages.select("page_id", "url", "html", site_of(F.col("url")).alias("site"))
    templates = stored(template_branches(pages), "templates")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [text_of_page(html.as_py() or "", set(branches.as_py() or ())) for html, branches in zip(b.column(2), b.column(3))]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return pages.join(templates, "site", "left").select("page_id", "url", "html", "branches").mapInArrow(
        rows, "page_id long, url string, text string, n_chars long")
