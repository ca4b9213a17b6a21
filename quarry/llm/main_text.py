"""The main text of web pages, found by gradient-boosted trees over the nodes of the page.

Every block element is described by the density of its subtree, its tag and attribute words, its
depth, its surroundings and its siblings. Boosted trees give each node its odds of belonging to the
article. The kept nodes are then chosen together: a node can be kept only with its parent, and the
choice with the best total odds wins, so no node contradicts the ones above it.

The trees are trained here. Paragraphs of a bounded sample of pages are set into many page layouts,
in which every part is known to belong to the article or not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import escape
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.pieces import text_slices
from quarry.session import materialize, new_work_dir

#: Elements that start a text block of their own.
BLOCKS = frozenset(
    "html body main article section header footer nav aside div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tbody thead "
    "tfoot tr td th caption blockquote pre figure figcaption address form fieldset legend details summary dialog hr".split()
)
#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style title template noscript svg iframe object select textarea button".split())
#: Elements that end at the start of another of the same group.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

#: Words in class and id attributes of articles, and of what surrounds them.
ARTICLE_WORDS = frozenset("article content main post entry story body text page blog news column hentry prose".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs header "
    "masthead footer sidebar side aside widget related recommended share social comment comments reply replies respond "
    "discussion cookie cookies consent notice alert popup modal overlay newsletter subscribe signup login search form "
    "pagination pager tags meta copyright legal disclaimer toolbar skip".split()
)
_ARTICLE_TAGS = frozenset(["article", "main"])
_OTHER_TAGS = frozenset("nav footer header aside form dialog fieldset".split())
_WORDS = re.compile(r"[a-z]+")
_STOPS = re.compile(r"[.,;:!?]")
_SPACE = re.compile(r"\s+")


class Node:
    """A block element: its place in the page, its attribute words and the figures of its own text."""

    __slots__ = ("tag", "parent", "depth", "words", "main", "chars", "linked", "stops", "blocks", "before")

    def __init__(self, tag: str, parent: int, depth: int, words: frozenset[str], main: str | None, before: int):
        self.tag, self.parent, self.depth, self.words, self.main, self.before = tag, parent, depth, words, main, before
        self.chars = self.linked = self.stops = self.blocks = 0


class PageNodes(HTMLParser):
    """The block elements of a page in page order, and its text blocks with the number of their element."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("", -1, 0, frozenset(), None, 0)]
        self.texts: list[tuple[int, str]] = []
        self.open, self.pieces, self.hidden = [0], [], ""
        self.links = self.linked = self.chars = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.pieces)).strip()
        if text:
            node = self.nodes[self.open[-1]]
            node.chars += len(text)
            node.linked += min(self.linked, len(text))
            node.stops += len(_STOPS.findall(text))
            node.blocks += 1
            self.chars += len(text)
            self.texts.append((self.open[-1], text))
        self.pieces, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            return
        if tag in HIDDEN:
            self.hidden = tag
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.pieces.append(" ")
        elif tag in BLOCKS:
            self.end_block()
            self.links = 0
            top = self.nodes[self.open[-1]].tag
            if top == "p" or top in _CLOSED_BY.get(tag, ()):
                self.open.pop()
            if tag == "hr":
                return
            named = dict(attrs)
            words = frozenset(_WORDS.findall(f"{named.get('class')} {named.get('id')} {named.get('role')}".lower()))
            parent = self.open[-1]
            self.open.append(len(self.nodes))
            self.nodes.append(Node(tag, parent, len(self.open) - 1, words, named.get("data-main"), self.chars))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.hidden = "" if tag in (self.hidden, "body") else self.hidden
        elif tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self.end_block()
            at = next((i for i in range(len(self.open) - 1, 0, -1) if self.nodes[self.open[i]].tag == tag), 0)
            if at:
                del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.pieces.append(data)
            self.linked += len(data) * self.links


N_FEATURES = 24


def node_features(nodes: list[Node]) -> np.ndarray:
    """A row of features for every node of a page."""
    n = len(nodes)
    parent = [node.parent for node in nodes]
    totals = np.array([(node.chars, node.linked, node.stops, node.blocks, 1) for node in nodes], "float64").tolist()
    children, article, other = [0] * n, [0] * n, [0] * n
    order = [0] * n
    for i in range(1, n):
        node, up = nodes[i], parent[i]
        order[i] = children[up]
        children[up] += 1
        is_article = node.tag in _ARTICLE_TAGS or bool(node.words & ARTICLE_WORDS)
        is_other = node.tag in _OTHER_TAGS or bool(node.words & OTHER_WORDS)
        article[i] = article[up] + is_article
        other[i] = other[up] + is_other
    for i in range(n - 1, 0, -1):
        totals[parent[i]] = [a + b for a, b in zip(totals[parent[i]], totals[i])]
    last = [-1] * n
    previous = [0.0] * n
    following = [0.0] * n
    for i in range(1, n):
        if last[parent[i]] >= 0:
            previous[i] = totals[last[parent[i]]][0]
            following[last[parent[i]]] = totals[i][0]
        last[parent[i]] = i
    page = max(totals[0][0], 1)
    rows = []
    for i, node in enumerate(nodes):
        chars, linked, stops, blocks, tags = totals[i]
        up = max(parent[i], 0)
        rows.append((
            node.depth, chars, chars / tags, chars / max(blocks, 1), linked / max(chars, 1), stops / max(chars, 1), tags,
            chars / page, node.before / page, order[i], children[up], children[i], previous[i], following[i],
            totals[up][0] / totals[up][4], article[i], other[i], len(node.words & ARTICLE_WORDS), len(node.words & OTHER_WORDS),
            node.tag in _ARTICLE_TAGS, node.tag in _OTHER_TAGS, node.tag == "p", node.tag[:1] == "h" and node.tag[1:].isdigit(),
            node.tag in ("ul", "ol", "li"),
        ))
    return np.array(rows, "float32")


class BoostedTrees:
    """Regression trees as arrays, so that many nodes are scored at once."""

    def __init__(self, trees: list[list[tuple[int, float, int, int, float]]], weights: list[float]):
        self.trees = [tuple(map(np.array, zip(*tree))) for tree in trees]
        self.weights = weights

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(features)), np.arange(len(features))
        for (feature, threshold, left, right, value), weight in zip(self.trees, self.weights):
            at = np.zeros(len(features), "int64")
            while (inner := feature[at] >= 0).any():
                goes_left = features[rows, np.maximum(feature[at], 0)] <= threshold[at]
                at = np.where(inner, np.where(goes_left, left[at], right[at]), at)
            total += weight * value[at]
        return 2 * total


def _tree_rows(tree) -> list[tuple[int, float, int, int, float]]:
    """Feature (-1 in a leaf), threshold, children and value of every node of a fitted Spark tree."""
    rows: list = []

    def add(node) -> int:
        at = len(rows)
        rows.append((-1, 0.0, 0, 0, node.prediction()))
        if node.subtreeDepth() > 0:
            split = node.split()
            rows[at] = (split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild()), 0.0)
        return at

    add(tree._call_java("rootNode"))
    return rows


def _part(draw: np.random.Generator, tag: str, names: list[str], inner: str, main: int) -> str:
    name = f' class="{draw.choice(names)}"' if draw.random() < 0.8 else ""
    return f'<{tag}{name} data-main="{main}">{inner}</{tag}>'


def layout_page(paragraphs: list[str], draw: np.random.Generator) -> str:
    """A page with some paragraphs as its article and others around it, each part marked as article or not."""
    article_names, other_names = sorted(ARTICLE_WORDS), sorted(OTHER_WORDS)

    def text(low: int, high: int) -> str:
        words = str(draw.choice(paragraphs)).split()
        start = int(draw.integers(max(len(words) - low, 1)))
        return escape(" ".join(words[start : start + int(draw.integers(low, high))]))

    def block(main: int, low: int, high: int, tag: str = "p") -> str:
        return f'<{tag} data-main="{main}">{text(low, high)}</{tag}>'

    def links() -> str:
        own = "".join(f'<li data-main="0"><a href="#">{text(1, 4)}</a></li>' for _ in range(draw.integers(3, 12)))
        return f'<ul data-main="0">{own}</ul>'

    def other() -> str:
        kind = draw.integers(5)
        tag = str(draw.choice([["nav", "div"], ["footer", "div"], ["aside", "div"], ["form", "div"], ["section", "div"]][kind]))
        inner = [
            links, lambda: text(4, 25), lambda: links() + block(0, 3, 30), lambda: text(2, 12),
            lambda: "".join(f'<div data-main="0">{block(0, 3, 60)}</div>' for _ in range(draw.integers(1, 8))),
        ][kind]()
        named = _part(draw, tag, other_names, inner, 0)
        return named if tag != "div" or "class" in named[:12] else _part(draw, "aside", other_names, inner, 0)

    body = "".join(block(1, 1, 200) for _ in range(draw.integers(1, 14)))
    if draw.random() < 0.3:
        body += f'<ul data-main="1">{"".join(block(1, 2, 30, "li") for _ in range(draw.integers(2, 6)))}</ul>'
    if draw.random() < 0.3:
        body += block(1, 2, 8, "h2") + "".join(block(1, 5, 150) for _ in range(draw.integers(1, 5)))
    if draw.random() < 0.3:
        body = _part(draw, "div", article_names, body, 1)
    title = block(1, 2, 14, "h1")
    within = "".join(other() for _ in range(draw.integers(0, 3))) if draw.random() < 0.5 else ""
    main = _part(draw, str(draw.choice(["article", "article", "main", "div", "section"])), article_names, title + body + within, 1)
    if draw.random() < 0.4:
        main = f'<div data-main="1">{main}{other() if draw.random() < 0.5 else ""}</div>'
    before, after = ("".join(other() for _ in range(draw.integers(0, 4))) for _ in range(2))
    return f'<html data-main="1"><body data-main="1">{before}{main}{after}</body></html>'


def train_node_model(pages: DataFrame, sample_pages: int = 300, layouts: int = 4, trees: int = 20) -> BoostedTrees:
    """Boosted trees trained on layouts of the paragraphs of at most ``sample_pages`` pages."""

    def lay_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page_id, html in zip(batch["page_id"], batch["html"]):
                paragraphs = [text for _, text in PageNodes(html).texts if len(text) > 40] or ["An empty page."]
                draw = np.random.default_rng(abs(int(page_id)))
                for _ in range(layouts):
                    nodes = PageNodes(layout_page(paragraphs, draw)).nodes
                    kept = [i for i, node in enumerate(nodes) if node.main]
                    yield pd.DataFrame({
                        "features": list(node_features(nodes)[kept].astype("float64")),
                        "label": [float(nodes[i].main) for i in kept],
                    })

    chosen = pages.where(F.col("html").isNotNull() & F.col("page_id").isNotNull()).select("page_id")
    chosen = chosen.orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages).withColumnRenamed("page_id", "_page")
    sample = pages.select("page_id", "html").join(F.broadcast(chosen), F.col("page_id") == F.col("_page")).drop("_page")
    examples = sample.mapInPandas(lay_out, "features array<double>, label double")
    examples = materialize(examples, f"{new_work_dir(pages.sparkSession, 'page-layouts')}/nodes").coalesce(4)
    if examples.isEmpty():
        return BoostedTrees([], [])
    model = GBTClassifier(maxIter=trees, maxDepth=5, stepSize=0.3, seed=11).fit(
        examples.select(array_to_vector("features").alias("features"), "label")
    )
    return BoostedTrees([_tree_rows(tree) for tree in model.trees], list(model.treeWeights))


def choose_nodes(nodes: list[Node], log_odds: np.ndarray) -> list[bool]:
    """The nodes to keep: the set with the largest total odds in which every node's parent is kept too.

    A node counts by the square root of its own text, so that long blocks outweigh wrappers.
    """
    gain = [odds * (1 + node.chars**0.5) for node, odds in zip(nodes, log_odds.tolist())]
    for i in range(len(nodes) - 1, 0, -1):
        if gain[i] > 0:
            gain[nodes[i].parent] += gain[i]
    keep = [True] * len(nodes)
    for i in range(1, len(nodes)):
        keep[i] = keep[nodes[i].parent] and gain[i] > 0
    return keep


def main_texts(htmls: list[str], model: BoostedTrees) -> list[str]:
    """The main text of each page: its kept text blocks in page order, one per line."""
    pages = [PageNodes(html) for html in htmls]
    odds = model.log_odds(np.concatenate([node_features(page.nodes) for page in pages]))
    out, end = [], 0
    for page in pages:
        start, end = end, end + len(page.nodes)
        keep = choose_nodes(page.nodes, odds[start:end])
        out.append("\n".join(text for node, text in page.texts if keep[node]))
    return out


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) of every row of ``pages``.

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms,
    comments and markup: character references decoded, white space within a block as one space,
    blocks joined by line breaks. A null or empty page, or one without an article, has an empty text.
    Repeated rows each give a row; other columns are ignored.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for htmls in batches:
            texts = [text for part in text_slices(htmls) for text in main_texts(part, sent.value)]
            yield pd.Series(texts, dtype="object")

    extracted = pages.select("page_id", "url", extract("html").alias("text"))
    return extracted.withColumn("n_chars", F.char_length("text").cast("long"))
