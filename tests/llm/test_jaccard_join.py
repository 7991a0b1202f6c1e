"""Components of the join against all pairs of small tables, compared as sets of words."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from farebox.llm import jaccard_join as j

from .conftest import sentence


def plain_set(text, size=4):
    w = (text or "").encode().lower().split()
    k = min(size, len(w))
    return {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set()


def plain_components(texts: dict, percent=85):
    sets, parent = {i: plain_set(t) for i, t in texts.items()}, {i: i for i in texts}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in combinations(sorted(texts), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * len(x & y) >= percent * len(x | y):
            lo, hi = sorted((top(a), top(b)))
            parent[hi] = lo
    return {i: (len(sets[i]), top(i)) for i in texts}


def edited(rng, text, n):
    words = text.split()
    for _ in range(n):
        at = rng.randrange(len(words))
        words[at:at + rng.randrange(2)] = [rng.choice("xyz") * rng.randint(1, 3)]
    return " ".join(words)


@pytest.mark.parametrize("frequent", [0, 3, 50])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(j, "FREQUENT", frequent)
    rng = random.Random(frequent)
    passage, texts = sentence(rng, 30), []
    for _ in range(12):  # families of edited copies of copies, many with one passage in common
        family = [sentence(rng, rng.choice([2, 3, 4, 5, 9, 40, 120])) + " " + passage * rng.randrange(2)]
        for _ in range(9):
            family.append(edited(rng, rng.choice(family), rng.randrange(5)))
        texts += family
    docs = dict(enumerate(rng.sample(texts, len(texts))))
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in j.similar_documents(rows).collect()}
    assert got == plain_components(docs)
    assert len({c for _, c in got.values()}) < len(docs) - 20


def test_links_within_a_group_that_shares_its_first_shingles_with_no_other(spark):
    """Four sets of one size begin alike in hash order; two pairs of them link, and no more."""
    words = sorted((f"w{i}" for i in range(400)), key=lambda w: next(j.shingle_sets([w], 1))[0])
    first, rest = words[:20], words[20:]
    texts = [first + rest[:80], first + rest[1:81], first + rest[100:180], first + rest[101:181]]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in j.similar_documents(rows, size=1).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 2}


def test_cells_rule_out_long_sets_but_no_link(spark):
    """Sets of 900 to 1,100 shingles, on both sides of a change in the number of cells."""
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(1100)]
    sets = [base[:1000], base[:1100], base[60:1060], base[400:1300] + [rng.getrandbits(64) for _ in range(300)]]
    rows = []
    for key, found in enumerate(sets):
        found = j.np.unique(j.np.array(found, j.np.uint64))
        cells = j.parity(found, 1 << len(found).bit_length())
        rows.append((key, len(found), cells.tolist(), found.view(j.np.int64).tolist()))
    both = spark.createDataFrame(rows, "key long, n long, cells array<long>, shingles array<long>")
    struct = F.struct("n", "cells")
    pairs = both.select(F.col("key").alias("a"), struct.alias("x")).join(
        both.select(F.col("key").alias("b"), struct.alias("y")), F.col("a") < F.col("b"))
    allowed = {(r.a, r.b) for r in pairs.where(j.cells_allow("x", "y", j.PERCENT)).collect()}
    assert allowed == {(0, 1), (0, 2), (1, 2)}
    assert {tuple(r) for r in j.linked(pairs.select("a", "b"), both, j.PERCENT).collect()} == allowed


def test_odd_rows(spark, odd_docs, no_docs):
    rows = odd_docs.collect()
    want = plain_components({r.doc_id: r.text for r in rows if r.doc_id is not None})
    got = j.similar_documents(odd_docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.doc_id is None or (r.n_shingles, r.component_id) == want[r.doc_id]
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    assert j.similar_documents(no_docs).count() == 0


def test_prefix_length():
    for n in range(1, 300):
        assert n - j.prefix_length(n) + 1 == min(k for k in range(n + 1) if 100 * k >= 85 * n)
