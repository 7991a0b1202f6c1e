"""Quality rules: text measures and a short-circuit cascade of reject rules.

``text_measures`` adds counts of words, symbols, repeated lines and repeated windows.
``cascade`` estimates each rule's cost and rejection rate on a sample and chains the
rules by rejections per second, so that a document rejected by a cheap, busy rule never
reaches the expensive ones. The order only decides how fast a verdict is reached: a
document is kept when no rule rejects it, whatever the order.

Defined cases: a null text counts as empty (no words, so it fails the length rule); an
input column named like an output column is replaced; repeated rows are judged one by
one; an empty table gives an empty result.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAPS = " \t\n\x0b\f\r"
MIN_WORDS = 50
#: A symbol standing alone is a word too, so symbols between all words reach only 0.5.
MAX_SYMBOLS_PER_WORD = 0.1
SAMPLE_ROWS = 500
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed"]


@dataclass(frozen=True)
class Rule:
    """A named condition that rejects a document when it is true."""

    name: str
    rejects: Column


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space, as an array."""
    inner = F.btrim(text, F.lit(GAPS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(
        F.split(inner, r"[ \t-\r]+"))


def count_matching(text: Column, not_matching: str) -> Column:
    """Characters left after removing every run that the pattern matches."""
    return F.length(F.regexp_replace(text, not_matching, "")).cast("bigint")


def repeated_window_words(docs: DataFrame, words_col: str, out: str) -> DataFrame:
    """Add how many words lie in a 3-word window that occurs again in the text.

    Each window is one long: its hash in the high bits, its position in just enough low
    bits for the text's length. One primitive sort makes equal windows neighbours, so a
    text made of a single repeated word costs n log n like any other. Windows of equal
    hash are compared word by word; only where different ones share a hash are they
    sorted again by their words.
    """
    def window(packed: str) -> str:
        return f"slice({words_col}, cast({packed} & (shiftleft(1L, _bits) - 1L) AS int) + 1, 3)"

    return (
        docs
        .withColumn("_bits", F.expr(f"length(bin(size({words_col})))"))
        .withColumn("_windows", F.expr(f"""
            CASE WHEN size({words_col}) < 3 THEN cast(array() AS array<bigint>)
            ELSE sort_array(transform(sequence(0, size({words_col}) - 3), i ->
                shiftleft(xxhash64(get({words_col}, i), get({words_col}, i + 1),
                                   get({words_col}, i + 2)), _bits) | cast(i AS bigint)))
            END"""))
        .withColumn("_alike", F.expr("""
            filter(_windows, (w, j) ->
                shiftright(w, _bits) <=> shiftright(get(_windows, j - 1), _bits)
                OR shiftright(w, _bits) <=> shiftright(get(_windows, j + 1), _bits))"""))
        .withColumn("_by_words", F.expr(f"""
            CASE WHEN size(filter(_alike, (w, j) ->
                shiftright(w, _bits) <=> shiftright(get(_alike, j - 1), _bits)
                AND {window('w')} <> {window('get(_alike, j - 1)')})) > 0
            THEN sort_array(transform(_alike, w -> struct({window('w')} AS words, w AS packed)))
            END"""))
        .withColumn("_starts", F.expr("""
            sort_array(transform(
                CASE WHEN _by_words IS NULL THEN _alike
                ELSE transform(filter(_by_words, (x, j) ->
                    x.words <=> get(_by_words, j - 1).words
                    OR x.words <=> get(_by_words, j + 1).words), x -> x.packed) END,
                w -> w & (shiftleft(1L, _bits) - 1L)))"""))
        .withColumn(out, F.expr("""
            aggregate(_starts, named_struct('n', 0L, 'last', -3L),
                (a, p) -> named_struct('n', a.n + least(3L, p - a.last), 'last', p),
                a -> a.n)"""))
        .drop("_bits", "_windows", "_alike", "_by_words", "_starts"))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures the rules read, plus ``base_failed``.

    ``base_failed``: fewer than 50 words, or over half of the words lie in repeated
    3-word windows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(GAPS)) != "")
    measured = (
        docs.drop(*MEASURES)
        .withColumn("_text", text)
        .withColumn("_words", words(F.col("_text")))
        .withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("bigint"))
        .withColumn("word_chars", count_matching(F.col("_text"), r"[ \t-\r]+"))
        .withColumn("n_symbols", count_matching(F.col("_text"), r"[^#*$%&|<>]+"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines")))
                    .cast("bigint")))
    measured = repeated_window_words(measured, "_words", "n_repeat_words")
    # Exploding one struct makes one row of one row. It keeps Spark from copying the
    # measures' long expressions into every filter that reads them.
    kept = [c for c in docs.columns if c not in MEASURES]
    return (measured.select(*kept, F.explode(F.array(F.struct(*MEASURES[:-1]))).alias("_m"))
            .select(*kept, "_m.*")
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))


def default_rules(text_col: str = "text") -> list[Rule]:
    """Rules on measured documents; the first ones are arithmetic, the last read the text."""
    text, n = F.col(text_col), F.col("n_words")
    return [
        Rule("base", F.col("base_failed")),
        Rule("symbols", F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * n),
        Rule("word_length", (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n)),
        Rule("repeated_lines", F.col("n_dup_lines") * 10 > n),
        Rule("few_letters", count_matching(text, r"[^\p{L}]+") < 0.5 * F.col("word_chars")),
        Rule("exclamations", count_matching(text, r"[^!?]+") > 0.5 * n),
        Rule("capitals", count_matching(text, r"[^\p{Lu}]+") > 0.6 * F.col("word_chars")),
    ]


def order_rules(measured: DataFrame, rules: list[Rule],
                sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by descending rejections per second on a sample of measured rows."""
    rows = measured.take(sample_rows)  # reads partitions only until it has enough rows
    if not rows:
        return rules
    sample = measured.sparkSession.createDataFrame(rows, measured.schema)
    gain = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sample.where(rule.rejects).count()
        gain[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda r: -gain[r.name])


def cascade(measured: DataFrame, rules: list[Rule] | None = None, text_col: str = "text",
            sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add ``kept``: true when no rule rejects the row.

    The rules are branches of one CASE in the measured order, so Spark stops at a row's
    first rejecting rule. A rule that is null for a row does not reject it.
    """
    rules = order_rules(measured, rules or default_rules(text_col), sample_rows)
    verdict = F.when(F.coalesce(rules[0].rejects, F.lit(False)), False)
    for rule in rules[1:]:
        verdict = verdict.when(rule.rejects, False)
    return measured.withColumn("kept", verdict.otherwise(True))


def judge(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Measure every document and add the cascade's verdict."""
    return cascade(text_measures(docs, text_col), text_col=text_col)
