"""Ranked search against a plain scorer of every document for every item."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farebox.llm import lexical_search as s

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k):
    found = [(i, terms(t)) for i, t in docs]
    found = [(i, Counter(t), len(t)) for i, t in found if t]
    n_docs, n_terms = len(found), sum(n for _, _, n in found)
    df = Counter(t for _, tf, _ in found for t in tf)
    out = []
    for item, text in items.items():
        scored = []
        for i, tf, n in found:
            m = 10 + 90 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in set(terms(text)) if tf[t])
            scored += [(-score, i is None, i or 0)] if score else []
        out += [(item, rank, None if null else i, -score)
                for rank, (score, null, i) in enumerate(sorted(scored)[:k], 1)]
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_ranks_as_a_plain_scorer(spark, odd_docs, block_bytes):
    rows = odd_docs.select("doc_id", "text").collect()
    items = {"a": "Same line; ONE two", "b": "É école naïve 日本語", "c": "", "d": "nowhere-at-all",
             None: "emoji 5 7", "e": " ".join(r.text or "" for r in rows[-8:])[:900]}
    queries = spark.createDataFrame([*items.items(), ("a", "Same line; ONE two"), ("c", None)],
                                    "item_id string, text string").withColumn("score", F.lit(1))
    got = s.search(odd_docs.repartition(3), queries, 4, block_bytes=block_bytes).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_search(rows, items, 4)))


def test_empty_tables(spark, odd_docs, no_docs):
    queries = spark.createDataFrame([("a", "one")], "item_id string, text string")
    assert s.search(no_docs, queries).count() == 0
    assert s.search(odd_docs, queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert s.search(odd_docs, queries.limit(0)).count() == 0
