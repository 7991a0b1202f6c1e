"""Benchmark decontamination: find training text that repeats benchmark items.

A benchmark item's word windows (10 consecutive words; a shorter item is one window)
are stored with their hashes, and the hashes alone, 8 bytes a window, are broadcast once
their number has been checked. The documents' windows of the same lengths are hashed in
one generated loop and probed against them; a second, small join verifies each hit on the
words themselves. Only hits leave the scan, so a training corpus of any size shuffles
little more than its document ids.

Defined cases: null texts have no words; repeated rows are judged alike; documents
sharing an id but not a text are told apart; null ids are kept; an input column named
like an output column is replaced; an empty benchmark contaminates nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.joins import is_small
from farebox.session import work_dir

WINDOW = 10
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ITEM_COLS = ["n_words", "n_hit", "item_ids", "hit_words", "contaminated"]


def plain_words(text: Column) -> Column:
    """Words of ASCII letters, digits and other characters beyond ASCII, A-Z lower-cased.

    Only A-Z change: ``lower`` does that by itself for a text that is all ASCII.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    text = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))
    return F.filter(F.split(text, NOT_WORD), lambda w: w != "")


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """Distinct windows of the items: hash, length, words and the items holding them."""
    items = (benchmark.select(F.col(id_col).alias("item_id"),
                              plain_words(F.col(text_col)).alias("words"))
             .where(F.size("words") > 0)
             .withColumn("k", F.least(F.size("words"), F.lit(window))))
    return (items
            .select("item_id", "k", "words",
                    F.explode(F.expr("sequence(1, size(words) - k + 1)")).alias("at"))
            .select("item_id", "k", F.expr("slice(words, at, k)").alias("item_words"))
            .groupBy("k", "item_words").agg(F.collect_set("item_id").alias("item_ids"))
            .withColumn("window_hash", F.xxhash64("item_words")))


def window_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Verified hits ``(doc_key, at, k, item_ids)`` of documents ``(doc_key, words)``."""
    lengths = [r.k for r in windows.select("k").distinct().collect()]  # at most WINDOW values
    found = []
    for k in lengths:
        known = windows.where(F.col("k") == k).drop("k")
        hashes = known.select("window_hash").distinct()
        small = is_small(hashes)
        starts = F.expr(f"CASE WHEN size(words) >= {k} THEN sequence(1, size(words) - {k} + 1) END")
        seen = F.expr(f"slice(words, at, {k})")
        scanned = docs.select("doc_key", "words", F.explode(starts).alias("at"))
        if small:
            scanned = (scanned.withColumn("window_hash", F.xxhash64(seen))
                       .join(F.broadcast(hashes), "window_hash", "left_semi"))
        hits = scanned.select("doc_key", "at", seen.alias("seen"), F.xxhash64(seen).alias("window_hash"))
        found.append(hits.join(known, "window_hash").where(F.col("seen") == F.col("item_words"))
                     .select("doc_key", "at", F.lit(k).alias("k"), "item_ids"))
    if not found:
        return docs.select("doc_key", F.lit(0).alias("at"), F.lit(0).alias("k"),
                           F.array().cast("array<string>").alias("item_ids")).limit(0)
    return reduce(DataFrame.unionByName, found)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Every document with its words, hit word positions and the items found in it.

    Adds ``n_words``, ``n_hit``, ``hit_words`` (1-based positions of the words inside an
    occurrence, null when clean), ``item_ids`` (as sorted strings) and ``contaminated``.
    """
    keyed = docs.drop(*ITEM_COLS).withColumn(
        "doc_key", F.struct(F.col(id_col).alias("id"),
                            F.xxhash64(F.col(text_col)).alias("text_hash")))
    words = plain_words(F.col(text_col))
    folder = work_dir(docs.sparkSession, "windows")
    benchmark_windows(benchmark, window=window).write.parquet(f"{folder}/windows")
    windows = docs.sparkSession.read.parquet(f"{folder}/windows")
    hits = window_hits(keyed.select("doc_key", words.alias("words")), windows)
    per_doc = (hits
               .groupBy("doc_key", "at", "k", "item_ids").agg(F.lit(1).alias("one"))
               .groupBy("doc_key")
               .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(
                        F.expr("sequence(at, at + k - 1)"))))).alias("hit_words"),
                    F.array_sort(F.array_distinct(F.flatten(F.collect_list(
                        F.expr("transform(item_ids, x -> cast(x AS string))"))))).alias("item_ids"))
               .select(F.col("doc_key").alias("hit_key"), "hit_words", "item_ids"))
    return (keyed.withColumn("n_words", F.size(words).cast("bigint"))
            .join(per_doc, F.col("doc_key").eqNullSafe(F.col("hit_key")), "left")
            .withColumn("n_hit", F.coalesce(F.array_size("hit_words"), F.lit(0)).cast("bigint"))
            .withColumn("item_ids", F.coalesce("item_ids", F.array().cast("array<string>")))
            .withColumn("contaminated", F.col("n_hit") > 0)
            .drop("doc_key", "hit_key"))


def without_spans(found: DataFrame, text_col: str = "text") -> DataFrame:
    """Cut the hit words out of each contaminated text, each with the gap after it."""
    text, other = F.col(text_col), NOT_WORD[1:-2]
    lead = F.regexp_extract(text, f"^[{other}]*", 0)
    pieces = F.regexp_extract_all(text, F.lit(f"([^{other}]+[{other}]*)"), F.lit(1))
    clean = F.filter(pieces, lambda _, i: ~F.array_contains(F.col("hit_words"), i + 1))
    return found.withColumn(text_col, F.when(
        F.col("contaminated"), F.concat(lead, F.array_join(clean, ""))).otherwise(text))
