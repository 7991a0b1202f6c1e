"""Benchmark hits against a brute-force scan of all windows."""

import random
import re

from pyspark.sql import functions as F

from farebox.llm import decontamination as d
from farebox.session import work_dir

from .conftest import sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    w, hit, found = words(text), set(), set()
    for item_id, item in items:
        v = words(item)
        k = min(10, len(v))
        windows = {tuple(v[i:i + k]) for i in range(len(v) - k + 1)} if v else set()
        for i in range(len(w) - k + 1):
            if tuple(w[i:i + k]) in windows:
                hit |= set(range(i, i + k))
                found.add(str(item_id))
    return len(w), len(hit), sorted(found)


def tables(spark, odd_texts):
    rng = random.Random(3)
    item = sentence(rng, 25)
    items = [(1, item), (2, "É École naïve"), (12, "one"), (3, None), (4, " , "), (5, item),
             (6, sentence(rng, 11, "ab"))]
    w = item.split()
    texts = list(odd_texts) + [
        sentence(rng, 30) + " " + item.upper() + " " + sentence(rng, 9), " ".join(w[:9]),
        " ".join(w[3:14]) + ", " + "; ".join(w[3:14]), "ÉCOLE É école naïve é École naïve"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, "one more"), (None, "one")],
                                 "doc_id long, text string")
    return docs, spark.createDataFrame(items, "item_id long, text string"), items


def test_hits_match_a_brute_force_scan(spark, odd_texts):
    docs, bench, items = tables(spark, odd_texts)
    rows = d.find_contamination(docs, bench).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n_words, r.n_hit, r.item_ids) == brute(r.text, items), r.text
        assert r.contaminated == (r.n_hit > 0)


def test_spans_are_cut_and_the_rest_stays(spark):
    bench = spark.createDataFrame([(1, "b c d")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "- A, b c d! e"), (2, "a b, c"), (3, None)],
                                 "doc_id long, text string")
    got = d.without_spans(d.find_contamination(docs, bench)).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["- A, e", "a b, c", None]


def test_empty_tables_and_clashing_columns(spark, odd_docs, no_docs):
    bench = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert d.find_contamination(no_docs, bench).count() == 0
    assert d.find_contamination(odd_docs, bench.limit(0)).where("contaminated").count() == 0
    clash = odd_docs.withColumns({"n_hit": F.lit("x"), "words": F.lit(1), "at": F.lit(2)})
    found = d.find_contamination(clash, bench).collect()
    assert all(r.contaminated == ("one" in words(r.text)) for r in found)


def test_a_replaced_benchmark_takes_effect(spark):
    path = work_dir(spark, "benchmark") + "/items"
    docs = spark.createDataFrame([(1, "one two"), (2, "three four")], "doc_id long, text string")
    for item, hit in (("one two", 1), ("three four", 2)):
        spark.createDataFrame([(7, item)], "item_id long, text string").write.mode("overwrite").parquet(path)
        found = d.find_contamination(docs, spark.read.parquet(path))
        assert [r.doc_id for r in found.where("contaminated").collect()] == [hit]


def test_a_large_benchmark_shuffles_no_word_list(spark):
    ids = spark.range(100_000)
    words = F.concat_ws(" ", *[F.concat(F.lit(f"w{i}x"), F.col("id")) for i in range(10)])
    windows = d.benchmark_windows(ids.select(F.col("id").alias("item_id"), words.alias("text")))
    docs = spark.createDataFrame([(1, ["a"] * 20)], "doc_key long, words array<string>")
    plan = d.window_hits(docs, windows)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
