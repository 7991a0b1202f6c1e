"""Quality measures against a plain Python count; the cascade against its rules."""

import re
from collections import Counter

from pyspark.sql import functions as F

from farebox.llm import quality_rules as q


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    n = Counter(windows)
    hit = {i + d for i, w in enumerate(windows) if n[w] > 1 for d in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(hit),
            len(words) < 50 or 100 * len(hit) > 50 * len(words))


def test_measures_match_a_plain_count(odd_docs):
    for row in q.text_measures(odd_docs).collect():
        assert tuple(row[c] for c in q.MEASURES) == measured(row.text), row.text


def test_windows_that_share_a_hash_are_not_repeats(spark):
    # In a text of 65,536 to 131,071 words, these two windows have the same shortened hash.
    one, other = "p14161455 q r", "p48380260 q r"
    filler = [" ".join(f"w{i}" for i in range(at, at + 30_000)) for at in (0, 30_000, 60_000)]
    texts = [" ".join([one, filler[0], other, filler[1], last, filler[2]]) for last in ("s", one)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    assert [r.n_repeat_words for r in q.text_measures(rows).orderBy("id").collect()] == [0, 6]


def test_kept_is_the_absence_of_a_rejecting_rule(odd_docs):
    m = q.text_measures(odd_docs)
    rules = q.default_rules()
    rows = q.cascade(m, rules).withColumn("bad", F.greatest(
        *(F.coalesce(r.rejects, F.lit(False)) for r in rules))).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.kept != r.bad for r in rows)


def test_clean_text_stays_and_junk_goes(spark):
    # made-up prose and made-up junk
    clean = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)} goes here." for i in range(60))
    junk = [clean.upper().replace(" ", "!! "), "word " * 80, clean.replace(" ", "*** "),
            " ".join(str(i * 7919) for i in range(80))]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([clean, *junk])], "id int, text string")
    assert [r.kept for r in q.judge(rows).orderBy("id").collect()] == [True] + [False] * 4


def test_symbols_between_words_are_junk(spark):
    # made-up words: symbols between all of them, between some of them, and a single one
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90)]
    some = " ".join(w + " |" * (i % 5 == 0) for i, w in enumerate(words))
    texts = [" | ".join(words), some, " ".join(words) + " & more"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    assert [r.kept for r in q.judge(rows).orderBy("id").collect()] == [False, False, True]


def test_busy_rule_comes_first_and_order_keeps_the_verdict(spark):
    rows = q.text_measures(spark.createDataFrame([("a b c",)] * 50, "text string"))
    rare, busy = q.Rule("rare", F.col("n_words") > 99), q.Rule("busy", F.col("n_words") < 50)
    assert [r.name for r in q.order_rules(rows, [rare, busy])] == ["busy", "rare"]
    assert not q.cascade(rows, [busy, rare]).where("kept").count()


def test_clashing_columns_and_empty_table(odd_docs, no_docs):
    clash = odd_docs.withColumns({"n_words": F.lit("x"), "kept": F.lit("x")})
    assert q.judge(clash).where("kept").count() == q.judge(odd_docs).where("kept").count()
    assert q.judge(no_docs).count() == 0
