"""Languages of made-up words: held-out accuracy and the odd cases."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farebox.llm import language_id as lid

from .conftest import sentence

LETTERS = {"aa": "abcdeo", "bb": "uvwxyz", "cc": "éèçaou"}


def labelled(spark, n, seed):
    rng = random.Random(seed)
    return spark.createDataFrame(
        [(i, sentence(rng, 30, LETTERS[lang]), lang) for i in range(n) for lang in LETTERS],
        "doc_id long, text string, lang string")


def test_held_out_accuracy(spark):
    model = lid.train(labelled(spark, 40, 1))
    rows = lid.identify(labelled(spark, 30, 2), model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_unseen_words_fall_back_to_letter_groups(spark):
    model = lid.train(labelled(spark, 40, 1))
    scorer = lid.Scorer(model)
    assert scorer.predict("wxyzwxyzwxyz")[0] == "bb"
    assert scorer.predict("ééçéèçéçèéç!")[0] == "cc"


def test_odd_documents(spark, odd_docs, no_docs):
    model = lid.train(labelled(spark, 10, 1))
    clash = odd_docs.withColumns({"score": F.lit("x"), "lang_pred": F.lit(1)})
    for r in lid.identify(clash, model).collect():
        letters = any(map(str.isalpha, r.text or ""))
        assert (r.lang_pred in LETTERS) == letters
        assert letters or (r.lang_pred, r.score) == ("und", 0.0)
    assert lid.identify(no_docs, model).count() == 0
    assert lid.train(no_docs) is None
    assert {r.lang_pred for r in lid.identify(odd_docs, None).collect()} == {"und"}


def test_a_small_language_keeps_its_words(spark):
    """One language has a hundred times the text of the other; both keep their frequent words."""
    big = [(i, " ".join(f"a{chr(97 + i % 26)}{chr(97 + j)}" for j in range(20)) * 5, "aa") for i in range(200)]
    docs = spark.createDataFrame([*big, (999, "uv uw uv uw", "bb")], "doc_id long, text string, lang string")
    model = lid.train(docs, max_words=10)
    assert {"uv", "uw"} <= set(model.word_rows) and len(model.word_rows) == 12


def test_scores_match_a_plain_dictionary(spark):
    """Known words by their smoothed share among all of a language's known words."""
    docs = labelled(spark, 20, 3)
    model, rows = lid.train(docs), docs.collect()
    counts = {x: Counter(w for r in rows if r.lang == x for w in r.text.split()) for x in LETTERS}
    words = set().union(*counts.values())
    for text in [r.text for r in rows[:9]] + [rows[0].text[:40].rsplit(" ", 1)[0] + " " + rows[1].text[:40].rsplit(" ", 1)[0]]:
        total = {x: sum(math.log((c[w] + 1) / (c.total() + len(words))) for w in text.split())
                 for x, c in counts.items()}
        best = max(total, key=total.get)
        lang, score = lid.Scorer(model).predict(text)
        assert lang == best
        assert score == pytest.approx(1 / sum(math.exp(t - total[best]) for t in total.values()))


def test_few_words_are_held(spark):
    """New words in every text do not pile up, and forgetting them changes no score."""
    model = lid.train(labelled(spark, 10, 1))
    scorer, texts = lid.Scorer(model), [" ".join(f"b{i}u{j}" for j in range(1000)) for i in range(120)]
    found = [scorer.predict(t) for t in texts]
    assert len(scorer.rows) <= 51_000
    assert found[-1] == lid.Scorer(model).predict(texts[-1])
