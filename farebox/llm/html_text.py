"""Main text of web pages by a graphical model over the page's element tree.

Every block element and every run of text is a node with two states, article or not. A
node's own potential comes from its tag, the words of its class, id and role, and, for a
text, its length and links; a potential on each parent-child edge says how likely a state
is under the parent's state. One sum-product pass up the tree and one down give each
text's probability of being article text, exactly, as the graph is a tree.

The weights are learned from labelled pages by gradient ascent on their likelihood.

Defined cases: null and empty pages have an empty text; repeated rows are read one by one;
an input column named like the output is replaced. Unclosed and misnested tags are closed
as browsers do; scripts, styles and titles hold no page text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .html_examples import FILLER, PAGES

# Tags whose text is never shown in the page.
UNSEEN = {"script", "style", "noscript", "template", "title", "iframe", "object", "svg"}
# Tags that format part of a text without ending it.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark "
             "meter q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
# Tags around a whole page, which say nothing about its parts.
OUTER = {"html", "head"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag of the group ends an open element of it, up to the given containers.
ENDS = [({"p"}, set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 "
                    "h5 h6 header hr main nav ol p pre section table ul".split()),
         {"td", "th", "li", "div", "article", "section", "body"}),
        ({"li"}, {"li"}, {"ul", "ol", "menu"}), ({"dt", "dd"}, {"dt", "dd"}, {"dl"}),
        ({"td", "th"}, {"td", "th", "tr"}, {"table"}), ({"tr"}, {"tr"}, {"table"}),
        ({"option"}, {"option"}, {"select"})]
# Words in class, id or role that name parts around an article, and its own parts.
AROUND = set("ad ads advert advertisement advertising alert author banner bar bio breadcrumb "
             "breadcrumbs button captcha comment comments consent cookie cookies copyright dialog "
             "disclaimer disqus feedback foot footer form gdpr head header login masthead menu modal "
             "navbar nav navigation newsletter notice notification pager pagination popup promo "
             "promotion rail rating recommended related replies reply respond search share sharing "
             "sidebar signup skip social sponsor sponsored subscribe subscription tags teaser toolbar "
             "topbar warning widget widgets contentinfo complementary discussion responses".split())
INSIDE = set("article articlebody body content entry main post story text prose".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
ROUNDS, RATE, PENALTY = 600, 0.3, 0.003


class Page(HTMLParser):
    """A page as nodes in document order: parent number, features, and text (or None)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.features, self.texts, self.labels = [-1], [("root",)], [None], [1]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.unseen, self.link, self.run, self.linked = "", False, [], 0
        self.feed(html)
        self.close()
        self.end_text()

    def add(self, features: tuple, text: str | None, label: int | None = None) -> int:
        parent = self.open[-1][1]
        self.parents.append(parent)
        self.features.append(features)
        self.texts.append(text)
        self.labels.append(self.labels[parent] if label is None else label)
        return len(self.parents) - 1

    def end_text(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            n = text.count(" ") + 1
            self.add(("text", "long" if n > 25 else "short" if n > 4 else "tiny",
                      "links" if 2 * self.linked > len(text) else "plain",
                      "sentence" if text[-1] in ".!?\"'”»…" else "phrase"), text)
        self.run, self.linked = [], 0

    def close_to(self, tags: set[str], until: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                self.end_text()
                del self.open[i:]
                return
            if self.open[i][0] in until:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.unseen or tag in OUTER:
            return
        if tag in UNSEEN:
            self.unseen = tag
            return
        attrs = dict(attrs)
        words = {w.lower() for k in ("class", "id", "role") for w in WORD.findall(attrs.get(k) or "")}
        around, inside = bool(words & AROUND), bool(words & INSIDE)
        if tag in INLINE and not around:
            self.link = self.link or tag == "a"
            self.run.append(" " if tag == "br" else "")
            return
        for tags, starts, until in ENDS:
            if tag in starts:
                self.close_to(tags, until)
        self.end_text()
        kind = "around" if around else "inside" if inside else "unnamed"
        label = 1 if "main" in attrs else 0 if "rest" in attrs or not self.open[1:] else None
        node = self.add(("tag " + tag, kind, f"{kind} {tag}"), None, label)
        if tag not in VOID:
            self.open.append((tag, node))

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            self.unseen = "" if tag == self.unseen else self.unseen
        elif tag == "a":
            self.link = False
        if any(t == tag for t, _ in self.open):
            self.close_to({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.run.append(data)
            self.linked += len(data) * self.link


class Model:
    """Weights of features and of the (parent state, child state) pairs."""

    def __init__(self):
        self.weights: dict[str, float] = {}
        self.edges = {(kind, p, c): float(p == c) for kind in "et" for p in (0, 1) for c in (0, 1)}

    def beliefs(self, page: Page) -> tuple[list[tuple[float, float]], list[tuple]]:
        """Sum-product: each node's probabilities, and each edge's joint ones (by child)."""
        n, weight = len(page.parents), self.weights.get
        own, sent, joint = [[0.5, 0.5] for _ in range(n)], [(1.0, 1.0)] * n, [()] * n
        edge = {k: tuple(math.exp(self.edges[k, p, c]) for p in (0, 1) for c in (0, 1)) for k in "et"}
        for i in range(n):
            own[i] = [1.0, math.exp(sum(weight(f, 0.0) for f in page.features[i]))]
        for i in range(n - 1, 0, -1):
            e, (a, b), parent = edge["t" if page.texts[i] else "e"], own[i], own[page.parents[i]]
            up0, up1 = e[0] * a + e[1] * b, e[2] * a + e[3] * b
            total = up0 + up1
            sent[i] = up0 / total, up1 / total
            p0, p1 = parent[0] * sent[i][0], parent[1] * sent[i][1]
            parent[0], parent[1] = p0 / (p0 + p1), p1 / (p0 + p1)
        total = sum(own[0])
        out = [(own[0][0] / total, own[0][1] / total)] * n
        for i in range(1, n):
            e, (a, b), (q0, q1) = edge["t" if page.texts[i] else "e"], own[i], out[page.parents[i]]
            r0, r1 = q0 / max(sent[i][0], 1e-300), q1 / max(sent[i][1], 1e-300)
            j = (r0 * e[0] * a, r0 * e[1] * b, r1 * e[2] * a, r1 * e[3] * b)
            total = sum(j)
            joint[i] = tuple(x / total for x in j)
            out[i] = joint[i][0] + joint[i][2], joint[i][1] + joint[i][3]
        return out, joint

    def learn(self, pages: list[Page]) -> None:
        """One step up the likelihood of the labels: seen less expected feature counts."""
        slope, edges = {}, dict.fromkeys(self.edges, 0.0)
        for page in pages:
            beliefs, joint = self.beliefs(page)
            for i, label in enumerate(page.labels):
                for f in page.features[i]:
                    slope[f] = slope.get(f, 0.0) + label - beliefs[i][1]
                if i:
                    kind = "t" if page.texts[i] else "e"
                    edges[kind, page.labels[page.parents[i]], label] += 1
                    for k, p in enumerate(joint[i]):
                        edges[kind, k // 2, k % 2] -= p
        for table, change in ((self.weights, slope), (self.edges, edges)):
            for k, g in change.items():
                w = table.get(k, 0.0)
                table[k] = w + RATE * (g / len(pages) - PENALTY * w)


@lru_cache(maxsize=1)
def trained_model() -> Model:
    """The model learned from the labelled example pages."""
    pages, model = [Page(p.format(**FILLER)) for p in PAGES], Model()
    for _ in range(ROUNDS):
        model.learn(pages)
    return model


def main_text(html: str | None, model: Model) -> str:
    """The article's blocks in page order, joined by single spaces."""
    if not html:
        return ""
    page = Page(html)
    beliefs, _ = model.beliefs(page)
    return " ".join(t for t, (_, p) in zip(page.texts, beliefs) if t and p > 0.5)


def extract(pages: DataFrame, html_col: str = "html", model: Model | None = None) -> DataFrame:
    """Add ``text``, the main text of each page."""
    shared = pages.sparkSession.sparkContext.broadcast(model or trained_model())

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(h, shared.value) for h in batch], dtype=object)

    return pages.withColumn("text", text(F.col(html_col).cast("string")))
