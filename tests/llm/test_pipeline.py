"""The pipeline on real tables: every stage keeps the documents' columns and drops rows."""

import random
import zlib
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline as p

from .conftest import DOCS, sentence


def test_stages(spark, root_small):
    docs = spark.read.parquet(f"{root_small}/documents.parquet")
    out = p.run(spark, root_small)
    assert out.columns == [*docs.columns, "lang_pred", "ids", "n_tokens"]
    assert 0 < out.count() < docs.count()
    assert out.select("doc_id").distinct().count() == out.count()


def test_stages_on_odd_and_empty_documents(spark, odd_docs, no_docs, root_small):
    for docs in (odd_docs.dropDuplicates(), no_docs):
        for _, stage in p.STAGES:
            got = stage(spark, docs, root_small)
            assert got.columns[:len(docs.columns)] == docs.columns
            assert got.count() <= docs.count()


def test_one_row_of_each_text_stays(spark, root_small):
    # made-up texts: ids are shared by copies and by different texts, or missing
    rng = random.Random(3)
    a, b, c, d, e = (sentence(rng, 80) for _ in range(5))
    rows = [(7, a), (7, a), (None, a), (3, b), (9, b), (7, c), (None, d), (None, e), (None, e)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], DOCS)
    kept = Counter((r.doc_id, r.text) for r in p.one_of_each(spark, docs, root_small).collect())
    assert kept == Counter([(7, a), (3, b), (7, c), (None, d), (None, e)])


def test_unlabelled_documents_with_letters_stay(spark, root_small):
    texts = ["plain words", "日本語", "12 + 34", "", None]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)
    kept = p.known_language(spark, docs, root_small).collect()
    assert sorted(r.doc_id for r in kept) == [0, 1]


def test_mislabelled_documents_go_and_the_language_stays(spark, root_small):
    # made-up words of two alphabets; the last two documents carry a wrong and an unlearned label
    rng = random.Random(8)
    rows = [(i, sentence(rng, 40, letters), lang, None) for i, (letters, lang) in enumerate(
        [("abcde", "aa"), ("vwxyz", "bb")] * 20 + [("abcde", None), ("vwxyz", "aa")])]
    rare = next(i for i in range(100, 200) if zlib.crc32(str(i).encode()) % 5 == 0)  # held out
    docs = spark.createDataFrame([*rows, (rare, sentence(rng, 40, "abcde"), "cc", None)], DOCS)
    kept = {r.doc_id: r.lang_pred for r in p.known_language(spark, docs, root_small).collect()}
    assert kept == {i: "aa" if i % 2 == 0 else "bb" for i in range(41)} | {rare: "aa"}


def test_own_columns_and_repeated_rows_stay_as_they_are(spark, root_small):
    rng = random.Random(5)
    texts = [sentence(rng, 80) for _ in range(6)]
    rows = [(i % 5, t, None, None) for i, t in enumerate(texts)]
    own = {"score": 0.5, "n_words": -1, "ids": "a", "n_tokens": -2, "_row": "b", "row": "c", "key": 4,
           "order": 1, "kept": "no", "lang_pred": "x", "contaminated": 3, "n_hit": 9}
    docs = spark.createDataFrame(rows + rows[:2], DOCS).withColumns({c: F.lit(v) for c, v in own.items()})
    for name, stage in p.STAGES:
        got = stage(spark, docs, root_small).select(*docs.columns)
        want = docs.dropDuplicates() if stage is p.one_of_each else docs
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty(), name
