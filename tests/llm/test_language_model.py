"""The block-wise model against dictionaries, and its probabilities against one."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import language_model as lm

from .conftest import sentence


def tokens(text):
    return [*(text or "").encode().lower().split(), lm.END]


class Plain:
    """The same model from dictionaries, over texts in memory."""

    def __init__(self, texts):
        self.words, self.pairs = Counter(), Counter()
        for t in map(tokens, texts):
            self.words.update(t)
            self.pairs.update(zip([lm.END, *t], t))
        self.n, self.v = sum(self.words.values()), len(self.words)
        self.dw, self.dp = self.factors(self.words), self.factors(self.pairs)
        lost = sum(c - self.dw(c) for c in self.words.values())
        self.left = max(lost, 0.5)
        self.scale = self.n - lost + self.left
        self.after = defaultdict(dict)
        for (h, w), c in self.pairs.items():
            self.after[h][w] = c

    @staticmethod
    def factors(counts):
        n = np.zeros(lm.LARGEST_DISCOUNTED + 3)
        for c in counts.values():
            n[min(c, len(n) - 1)] += 1
        d = lm.discounts(n)
        return lambda c: c * d[min(c, len(d) - 1)]

    def word(self, w):
        c = self.words[w]
        return (self.dw(c) if c else self.left) / self.scale

    def pair(self, h, w):
        if not self.words[h]:
            return self.word(w)
        lost = sum(c - self.dp(c) for c in self.after[h].values())
        left = max(lost, 0.5)
        scale = self.words[h] - lost + left
        if w in self.after[h]:
            return self.dp(self.after[h][w]) / scale
        return left / scale / (1 - sum(map(self.word, self.after[h]))) * self.word(w)


def corpus(odd_texts):
    rng = random.Random(11)
    return [*odd_texts, *(sentence(rng, rng.randint(1, 80), "abc") for _ in range(60))]


def test_scores_match_dictionaries(spark, odd_texts):
    texts = corpus(odd_texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = lm.score_documents(docs, F.col("doc_id") % 4 != 1, block_chars=700).collect()
    plain = Plain([t for i, t in enumerate(texts) if i % 4 != 1])
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        t = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (
            len(t), sum(w in plain.words for w in t), plain.n)
        assert r.base_score == pytest.approx(
            sum(math.log10((plain.words[w] + 1) / (plain.n + plain.v + 1)) for w in t))
        assert r.score == pytest.approx(
            sum(math.log10(plain.pair(h, w)) for h, w in zip([lm.END, *t], t)), rel=1e-5)


def test_probabilities_sum_to_one(odd_texts):
    plain = Plain(corpus(odd_texts))
    for h in [*list(plain.words)[:50], b"never seen"]:
        assert sum(plain.pair(h, w) for w in [*plain.words, b"never seen"]) == pytest.approx(1)


def test_no_training_text_and_no_text(spark, odd_docs, no_docs):
    rows = lm.score_documents(odd_docs, F.lit(None).cast("boolean")).collect()
    assert len(rows) == odd_docs.count()
    assert {(r.n_known, r.train_tokens, r.score) for r in rows} == {(0, 0, 0.0)}
    assert lm.score_documents(no_docs, F.lit(True)).count() == 0
