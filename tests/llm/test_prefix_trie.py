"""The trie against a plain one of nested prefixes, and the search depths against their meaning."""

import random

from pyspark.sql import functions as F

from farebox.llm import prefix_trie as p

TURNS = "conv_id long, turn int, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    below = {node: [x for x in members if x[:len(node)] == node] for node in members}
    children = {node: sum(len(x) == len(node) + 1 for x in below[node]) for node in members}
    spared = {x: (len(m) - 1) * len(x[-1][1].encode()) if x else 0 for x, m in members.items()}
    return {(min(m), len(x), min(members[x[:-1]]) if x else None, len(m), children[x],
             sum(children[y] == 0 for y in below[x]), sum(spared[y] for y in below[x]))
            for x, m in members.items()}


def check(spark, conversations):
    rows = [(c, t, *said) for c, turns in conversations.items() for t, said in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    nodes, ends = p.build(spark.createDataFrame(rows, TURNS), ids)
    got = [tuple(r) for r in nodes.drop("opening").collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(conversations)
    at_node = {r.opening: (r.conv_id, r.depth) for r in nodes.collect()}
    for r in ends.collect():
        turns = conversations[r.conv_id]
        same = [c for c, other in conversations.items() if other[:len(turns)] == turns]
        assert at_node[r.opening] == (min(same), len(turns))


def test_random_tries(spark):
    rng = random.Random(3)
    said = [("user", "a"), ("assistant", "a"), ("user", "ñé"), ("", "")]
    for longest, n in ((6, 60), (40, 25)):
        conversations = {}
        for c in range(n):
            base = conversations[rng.randrange(c)] if c and rng.random() < 0.8 else []
            own = [rng.choice(said[:2 + c % 3]) for _ in range(rng.randrange(longest))]
            conversations[c] = base[:rng.randrange(len(base) + 1)] + own
        check(spark, conversations)


def test_a_long_chain_with_branches_and_copies(spark):
    chain = [("user", str(i)) for i in range(70)]
    cuts = [70, 70, 1, 2, 31, 32, 33, 63, 64, 65, 0]
    check(spark, {c: chain[:n] + ([("user", "other")] if c % 2 else []) for c, n in enumerate(cuts)})


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 3, "user", "x"), (2, None, "", ""), (2, 3, "user", "x"),
            (None, 1, "user", "x"), (None, 1, "user", "x")]
    turns = spark.createDataFrame(rows, TURNS).withColumn("opening", F.lit("own"))
    got = {(r.conv_id, r.depth, r.n_convs) for r in p.build(turns)[0].collect()}
    assert got == {(1, 0, 3), (1, 1, 2), (1, 2, 2), (None, 1, 1), (None, 2, 1)}
    assert p.build(turns.limit(0))[0].count() == 0


def test_fattest(spark):
    pairs = [(a, b) for b in range(1, 40) for a in range(b)]
    got = (spark.createDataFrame(pairs, "a int, b int")
           .select("a", "b", p.fattest(F.col("a"), F.col("b")).alias("f")).collect())
    for a, b, f in got:
        assert f == max(range(a + 1, b + 1), key=lambda x: x & -x)
