"""The main text of web pages, by boosted trees over the nodes of the page.

Every block element and every run of text between block boundaries is a node.  Trees judge each node by
its text, links, place, siblings, names and surroundings.  The choice over a whole page then is the
likeliest one without contradictions: text is only kept inside elements that are kept.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplog.llm.page_layouts import DROP, KEEP, labelled_page
from snaplog.llm.trees import BoostedTrees, fit_trees
from snaplog.sources.tables import read_table

TRAINING_PAGES = 1500

#: Elements that never show text, and those that have no content.
HIDDEN = frozenset("script style template noscript head title svg iframe object canvas select textarea".split())
#: Elements that can stand in a head; any other one ends it.
IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that begin a block, by kind.
KINDS = {
    kind: number
    for number, tags in enumerate(
        (
            "p",
            "h1 h2 h3 h4 h5 h6",
            "li dd dt",
            "ul ol dl menu",
            "div",
            "article main",
            "section",
            "nav",
            "header",
            "footer",
            "aside",
            "form fieldset button label legend dialog",
            "table tbody thead tfoot tr td th caption",
            "blockquote pre figure figcaption address details summary",
            "html body",
        )
    )
    for kind in tags.split()
}
TEXT = 15

#: Words in class, id and role that tell what an element is for, by group.
NAMES = {
    name: number
    for number, names in enumerate(
        (
            "ad ads advert advertisement banner sponsor sponsored promo promotion",
            "nav navbar navigation menu breadcrumb breadcrumbs pagination toc tabs",
            "footer copyright legal imprint",
            "header masthead topbar branding logo",
            "sidebar aside related recommended widget rail teaser trending more",
            "comment comments responses discussion replies reply disqus reader",
            "cookie consent notice alert gdpr popup modal privacy",
            "newsletter signup subscribe search login form share social",
            "article content post entry story text body main copy",
        )
    )
    for name in names.split()
}
GROUPS = 9
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACE = re.compile(r"\s+")
MARKS = re.compile(r"[.,;:!?]")

#: Per node: kind, groups of its names, parent, last node below it + 1; text: characters, linked ones, marks.
COLUMNS = 7


@dataclass
class Page(HTMLParser):
    """Nodes of a page in page order; texts of those that are runs of text."""

    nodes: list[list[int]] = field(default_factory=list)
    texts: dict[int, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []
        #: Open elements from the outermost hidden one on.
        self.hidden: list[str] = []
        self.links = 0
        self.pieces: list[str] = []
        self.linked = 0

    def _node(self, kind: int, names: int) -> int:
        parent = next((n for _, n in reversed(self.open) if n >= 0), -1)
        self.nodes.append([kind, names, parent, len(self.nodes) + 1, 0, 0, 0])
        return len(self.nodes) - 1

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.pieces)).strip()
        if text:
            node = self._node(TEXT, 0)
            self.texts[node] = text
            self.nodes[node][4:] = len(text), min(self.linked, len(text)), len(MARKS.findall(text))
        self.pieces, self.linked = [], 0

    def _leave(self, depth: int) -> None:
        while len(self.open) > depth:
            tag, node = self.open.pop()
            self.links -= tag == "a"
            if node >= 0:
                self.nodes[node][3] = len(self.nodes)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if "head" in self.hidden and (tag == "body" or self.hidden[-1] == "head" and tag not in IN_HEAD):
            del self.hidden[self.hidden.index("head") :]
        if (self.hidden or tag in HIDDEN) and tag not in VOID:
            self.hidden.append(tag)
        if self.hidden or tag in VOID:
            if tag == "br":
                self.pieces.append(" ")
            return
        if tag not in KINDS:
            self.open.append((tag, -1))
            self.links += tag == "a"
            return
        self.end_block()
        closes = ("p",) if tag != "li" else ("p", "li")
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] in closes:
                self._leave(depth)
                break
            if self.open[depth][0] in KINDS:
                break
        names = 0
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                for name in NAME.findall(value):
                    group = NAMES.get(name.lower())
                    names |= 1 << group if group is not None else 0
        self.open.append((tag, self._node(KINDS[tag], names)))

    def handle_endtag(self, tag: str) -> None:
        if tag in self.hidden:
            while self.hidden.pop() != tag:
                pass
            return
        depth = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if self.hidden:
            if depth is None:
                return
            self.hidden.clear()  # left open inside an element that ends here
        if tag in KINDS:
            self.end_block()
        if depth is not None:
            self._leave(depth)

    def handle_data(self, data: str) -> None:
        if self.hidden and self.hidden[-1] == "head" and data.strip():
            self.hidden.pop()
        if not self.hidden:
            self.pieces.append(data)
            self.linked += len(data) if self.links > 0 else 0


def parse_page(html: str) -> Page:
    """The nodes of a page; what is open at its end closes there."""
    page = Page()
    page.feed(html)
    page.close()
    page.end_block()
    page._leave(0)
    return page


def node_features(pages: list[Page]) -> np.ndarray:
    """Features of all nodes of all pages, one after another."""
    counts = np.array([len(p.nodes) for p in pages], np.int64)
    start = np.repeat(np.cumsum(counts) - counts, counts)
    nodes = np.array([n for p in pages for n in p.nodes], np.int64).reshape(-1, COLUMNS)
    kind, names, parent, end = nodes[:, :4].T
    end = end + start
    above = np.where(parent >= 0, parent + start, np.arange(len(nodes)))
    leaf = kind == TEXT
    sums = np.concatenate([np.zeros((1, 4)), np.cumsum(np.column_stack([nodes[:, 4:], leaf]), axis=0)])
    chars, linked, marks, runs = (sums[end] - sums[np.arange(len(nodes))]).T
    first, last = start, start + np.repeat(counts, counts)
    total = (sums[last] - sums[first])[:, 0]
    before = (sums[np.arange(len(nodes))] - sums[first])[:, 0]
    kinds = 1 << kind
    chain = above.copy()
    kinds_above, groups_above = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64)
    depth = np.zeros(len(nodes))
    inside = parent >= 0
    while inside.any():
        kinds_above[inside] |= kinds[chain[inside]]
        groups_above[inside] |= names[chain[inside]]
        depth[inside] += 1
        inside = inside & (parent[chain] >= 0)
        chain = above[chain]
    siblings = np.bincount(above, parent >= 0, len(nodes))[above]
    alike = np.unique(above * 16 + kind, return_inverse=True, return_counts=True)
    own = np.column_stack([np.log1p(chars), linked / np.maximum(chars, 1), np.log1p(chars / np.maximum(runs, 1)), marks / np.maximum(chars, 1), chars / np.maximum(total, 1)])
    bits = [(values[:, None] >> np.arange(n)) & 1 for values, n in ((kinds, 16), (names, GROUPS), (kinds_above, 15), (groups_above, GROUPS))]
    place = np.column_stack([depth, before / np.maximum(total, 1), np.log1p(siblings), alike[2][alike[1]] / np.maximum(siblings, 1), np.log1p(end - np.arange(len(nodes)))])
    return np.column_stack([own, own[above], place, *bits])


@functools.cache
def page_model(pages: int = TRAINING_PAGES) -> BoostedTrees:
    """Trees that tell nodes with main text from others, fitted to generated pages."""
    parsed = [parse_page(labelled_page(seed)) for seed in range(pages)]
    labels = []
    for page in parsed:
        keep = np.zeros(len(page.nodes) + 1)
        for node, text in page.texts.items():
            keep[node + 1] = KEEP in text
            page.nodes[node][4] -= text.count(KEEP) + text.count(DROP)
        keep = np.cumsum(keep)
        labels.append([keep[n[3]] > keep[i] for i, n in enumerate(page.nodes)])
    return fit_trees(node_features(parsed), np.concatenate(labels).astype(float))


def choose_nodes(nodes: list[list[int]], odds: list[float]) -> list[bool]:
    """The likeliest choice in which every kept node lies in kept ones.

    ``odds`` are log odds.  What a kept node gains is its own odds and whatever its children can add.
    """
    gain = list(odds)
    for i in range(len(nodes) - 1, -1, -1):
        parent = nodes[i][2]
        if parent >= 0 and gain[i] > 0:
            gain[parent] += gain[i]
    kept = []
    for i, node in enumerate(nodes):
        kept.append(gain[i] > 0 and (node[2] < 0 or kept[node[2]]))
    return kept


def main_text(html: str, model: BoostedTrees):
    """A column with the main text of a column of pages: its blocks, one to a line.

    White space inside a block is one space.  Null and empty pages, and pages without main text, give
    the empty text.
    """

    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        out = []
        for a in range(0, len(pages), 200):
            parsed = [parse_page(p or "") for p in pages[a : a + 200].to_pylist()]
            if not any(p.nodes for p in parsed):
                out += [""] * len(parsed)
                continue
            odds, at = model.log_odds(node_features(parsed)).tolist(), 0
            for page in parsed:
                kept = choose_nodes(page.nodes, odds[at : at + len(page.nodes)])
                at += len(page.nodes)
                out.append("\n".join(t for node, t in page.texts.items() if kept[node]))
        return pa.array(out, pa.string())

    return text(F.col(html))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", main_text("html", page_model()).alias("text")).withColumn("n_chars", F.char_length("text").cast("bigint"))
