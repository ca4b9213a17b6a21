"""Main texts of pages whose layouts the model hasn't seen, and of the given pages."""

import os
import re
from html import unescape

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.main_text import Node, PageNodes, choose_nodes, extract_main_text, train_node_model
from quarry.sources.tables import read_table

PARAGRAPH = "The council met on Tuesday to discuss the new bridge, its costs and the traffic it will bring to the old town."


@pytest.fixture(scope="module")
def pages(spark):
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "pages")


@pytest.fixture(scope="module")
def model(pages):
    return train_node_model(pages)


def article_text(html: str) -> str:
    """The blocks of the page's article element, found by its tags alone."""
    article = re.search(r"<article>(.*?)(</article>|$)", html, re.S)[1]
    blocks = re.split(r"</?(?:p|h1|ul|li|div)>", article)
    texts = [re.sub(r"\s+", " ", unescape(re.sub(r"<br>", " ", re.sub(r"</?b>", "", b)))).strip() for b in blocks]
    return "\n".join(t for t in texts if t)


def test_given_pages(pages, model):
    whole = pages.where(F.col("html").contains("</article>"))
    rows = extract_main_text(whole, model).join(whole.select("page_id", "html"), "page_id").collect()
    assert len(rows) > 1000
    assert sum(r.text == article_text(r.html) for r in rows) / len(rows) > 0.99
    assert all(r.n_chars == len(r.text) for r in rows)


# Invented pages in common layouts; the words "keep" and "drop" say where a text belongs.
LAYOUTS = [
    '<div class="site-header"><a href="/">drop Home</a></div><div class="cookie-notice">drop We use cookies.</div>'
    '<div id="main-content"><h1>keep Title</h1><p>keep {p}</p><p>keep {p}</p>'
    '<div class="comments"><h3>drop 2 comments</h3><div class="comment"><p>drop I do not agree with this at all.</p></div></div></div>'
    '<div class="footer">drop Imprint</div>',
    '<body><header><nav><a href=a>drop One</a> <a href=b>drop Two</a></nav></header><main><article><h2>keep T</h2>'
    '<p>keep {p} <a href="x">a link</a> {p}<p>keep {p}<ul><li>keep first point of the list<li>keep second point</ul></article>'
    '<aside><h4>drop Related</h4><ul><li><a href=c>drop Other story</a></li></ul></aside></main>'
    '<form class="newsletter">drop Your mail <input name=m><button>drop Go</button></form><footer>drop (c)</footer>',
]


@pytest.mark.parametrize("html", LAYOUTS)
def test_common_layouts(spark, model, html):
    page = spark.createDataFrame([(1, "u", html.replace("{p}", PARAGRAPH))], "page_id long, url string, html string")
    text = extract_main_text(page, model).first().text
    assert "drop" not in text
    assert text.count("keep") == html.count("keep")


def test_markup_is_decoded_once_and_white_space_joined():
    page = PageNodes(
        "<!-- no --><title>t</title><script>var t='</p>';</script><p>a &amp;amp; b&nbsp;\n <b>c</b>d<br>e</p>x<div> <p>f &lt;p&gt; &eacute"
    )
    assert [text for _, text in page.texts] == ["a &amp; b cde".replace("cde", "cd e"), "x", "f <p> é"]


def test_no_node_is_kept_without_its_parent():
    draw = np.random.default_rng(3)
    for _ in range(200):
        nodes = [Node("", -1, 0, frozenset(), None, 0)]
        nodes += [Node("div", int(draw.integers(i)), 0, frozenset(), None, 0) for i in range(1, 9)]
        odds = draw.normal(size=9)
        keep = choose_nodes(nodes, odds)
        closed = [
            sum(odds[i] for i in range(1, 9) if own >> i & 1) for own in range(1, 1 << 9, 2)
            if all(own >> nodes[i].parent & 1 for i in range(1, 9) if own >> i & 1)
        ]
        assert all(keep[nodes[i].parent] for i in range(1, 9) if keep[i])
        assert sum(odds[i] for i in range(1, 9) if keep[i]) == pytest.approx(max(closed))


def test_odd_pages(spark, model):
    rows = [(1, None, None), (1, "u", ""), (2, "u", "<"), (3, "u", "<p"), (None, "u", "<div>" * 3000 + "deep"), (4, "u", f"<p>{PARAGRAPH * 5000}")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    found = extract_main_text(pages, model).collect()
    assert len(found) == len(rows)
    assert [r.text for r in found if r.page_id == 1] == ["", ""]
    assert all(r.n_chars == len(r.text) for r in found)
    assert extract_main_text(pages.limit(0), model).collect() == []
    assert extract_main_text(pages, train_node_model(pages.limit(0))).count() == len(rows)
