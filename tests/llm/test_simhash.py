"""Fingerprints bit by bit, and groups against all pairs of a small table."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from farebox.llm import simhash as s


def slow_fingerprint(text):
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    k = min(3, len(w))
    h = [xxhash.xxh64(b" ".join(w[i:i + k]), seed=42).intdigest() for i in range(len(w) - k + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_fingerprints(odd_texts):
    for t in odd_texts:
        assert s.fingerprint(t) == slow_fingerprint(t), t


def groups(values, bits):
    parent = {v: v for v in values}

    def top(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for a, b in combinations(parent, 2):
        if bin(a ^ b).count("1") <= bits:
            lo, hi = sorted((top(a), top(b)))
            parent[hi] = lo
    return {v: top(v) for v in values}


def family(rng, n):
    """Random fingerprints, some of them with one to three bits changed again and again."""
    out = [rng.getrandbits(64) for _ in range(n)] + [0, 1 << 63, 3]
    for _ in range(n):
        v = rng.choice(out)
        for b in rng.sample(range(64), rng.randint(1, 3)):
            v ^= 1 << b
        out.append(v)
    return list(dict.fromkeys(out))


@pytest.mark.parametrize("bits,limit", [(2, 1000), (2, 3), (1, 1000), (1, 3), (0, 3)])
def test_links_connect_what_all_pairs_connect(spark, bits, limit):
    values = family(random.Random(bits * 10 + limit), 150)
    signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(v,) for v in signed], "fp long")
    links = s.links(rows, bits, limit).collect()
    u = lambda v: v & (1 << 64) - 1
    assert all(bin(u(r.a) ^ u(r.b)).count("1") <= 2 * bits or limit > 3 for r in links)
    roots = {u(r.node): r.root for r in s.components(s.links(rows, bits, limit)).collect()}
    want = groups(values, bits)
    by_want = {}
    for v in values:
        by_want.setdefault(want[v], set()).add(roots.get(v, v if v < 1 << 63 else v - (1 << 64)))
    assert all(len(x) == 1 for x in by_want.values())
    assert len(set().union(*by_want.values())) == len(by_want)


def test_documents(spark, odd_docs, no_docs):
    rows = s.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_text = {}
    text = {r.doc_id: r.text for r in odd_docs.collect()}
    for r in rows:
        assert r.fingerprint == f"{slow_fingerprint(text[r.doc_id]):016x}"
        by_text.setdefault(r.fingerprint, set()).add(r.component_id)
    assert by_text["0" * 16] == {0}
    assert all(len(x) == 1 for x in by_text.values())
    assert s.near_duplicates(no_docs).count() == 0
