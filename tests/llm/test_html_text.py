"""Main text of made-up pages with other layouts than the training examples."""

import re
from html import unescape

import pytest

from farebox.llm import html_text as h

LONG = ("The harvest was late this year because of the cold spring, and most of the farms along "
        "the valley had to hire more hands than usual to bring it in before the first frost.")
PAGES = {
    "scripts and entities": (
        "<html><head><title>no</title><script>var a='<p>no</p>';</script></head><body><nav>"
        f"<a>no</a></nav><article><h1>A &amp; B</h1><p>{LONG}<br>caf&eacute;\n  x</article></body>",
        f"A & B {LONG} café x"),
    "classes instead of tags": (
        "<div class='top-menu'><ul><li><a>no</a></li></ul></div><div class='articleBody'><h2>Yes</h2>"
        f"<p>{LONG}<p>End.</div><div id='comments'><p>{LONG}</p></div><div class='site-footer'>no</div>",
        f"Yes {LONG} End."),
    "parts inside the article": (
        f"<main><h1>Yes</h1><div class='cookie-notice'>{LONG}</div><p>{LONG}</p><form><p>no</p></form>"
        f"<section class='comments'><p>{LONG}</p></section></main>", f"Yes {LONG}"),
    "one paragraph": (f"<html><head><title>no</title></head><body><p>{LONG}</p></body></html>", LONG),
    "text split by line breaks": (f"<body>{LONG}<br><br>{LONG}<br>\nEnd.</body>", f"{LONG} {LONG} End."),
    "only preformatted text": (f"<body><pre>{LONG}\n  {LONG}</pre></body>", f"{LONG} {LONG}"),
    "plain text": (LONG, LONG),
    "short plain text": ("Closed today.", "Closed today."),
    "misleading names": (
        "<body class='has-sidebar'><div class='top-menu'><a>no</a></div><article><h1>Yes</h1>"
        f"<p class='share-price'>{LONG}</p><p class='comment-on-rules'>{LONG}</p></article>"
        "<div class='share'><a>no</a></div></body>", f"Yes {LONG} {LONG}"),
}


@pytest.mark.parametrize("name", PAGES)
def test_layouts(name):
    html, want = PAGES[name]
    assert h.main_text(html, h.trained_model()) == want


def test_marginals_match_all_labellings():
    model = h.trained_model()
    page = h.Page("<div class=menu><a>x</a></div><article><p>One two.</p></article>")
    n, weights = len(page.parents), {}
    for labels in ([bits >> i & 1 for i in range(n)] for bits in range(1 << n)):
        s = sum(model.weights.get(f, 0) for i in range(n) if labels[i] for f in page.features[i])
        s += sum(model.edges["t" if page.texts[i] else "e", labels[page.parents[i]], labels[i]]
                 for i in range(1, n))
        weights[tuple(labels)] = h.math.exp(s)
    total = sum(weights.values())
    for i, (_, p) in enumerate(model.beliefs(page)[0]):
        assert p == pytest.approx(sum(w for x, w in weights.items() if x[i]) / total)


def test_real_pages(spark, root_small):
    for r in h.extract(spark.read.parquet(f"{root_small}/pages.parquet")).collect():
        article = re.search("<article>(.*)</article>", r.html, re.S)[1]
        article = re.sub(r"</?(?:p|h1|br)\b[^>]*>", " ", article)
        assert r.text == " ".join(unescape(re.sub("<[^>]*>", "", article)).split())


def test_odd_pages(spark):
    rows = [(None,), ("",), (" ",), ("<p",), ("</div></p>",), ("<div>" * 3000 + "x",), ("<!-- a",)]
    pages = spark.createDataFrame(rows * 2, "html string").selectExpr("html", "1 AS text")
    assert h.extract(pages).where("text IS NULL").count() == 0
    assert h.extract(pages.limit(0)).count() == 0
