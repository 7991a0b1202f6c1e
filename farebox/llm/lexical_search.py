"""Ranked lexical search: every item of a query set against all documents, read as they are.

No document is indexed. The terms of all items form one Aho-Corasick automaton, in which each
term is guarded by a blank on either side, as are the terms of a text once all other characters
are blanks; so a scan of the text finds exactly the whole terms, with how often each occurs.
Each term leads to the items that hold it.

The corpus is scanned twice: first for what the weights need (documents, terms, and documents
with each term), then for the scores. A task keeps its best documents for each item and nothing
else, so what leaves a scan doesn't grow with the texts. A query set is scanned in blocks of
items, each small enough to be sent to every task.

The score is BM25 in whole numbers, the same on every machine: with ``n`` terms in the document,
``N`` documents and ``L`` terms in all, ``m = 10 + (90 n N) div L``, a term that occurs ``tf``
times adds ``w * (10^9 tf div (1000 tf + 8 m))``, and ``w = floor(1000 ln((2N+2) / (2df+1)))``.

Defined cases: a null or empty text holds no term and is never found; query rows that share an id
are one item, null being an id as well; repeated documents are ranked one by one, null ids after
all others of the same score; other columns are ignored; an empty table finds nothing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most query text, in bytes, that one automaton is made from.
BLOCK_BYTES = 8 << 20
#: Documents scored between two looks at the best so far.
TEXTS_AT_ONCE = 256
BLANK = 32
#: A-Z in lower case; every ASCII character but letters and digits is a blank.
PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else BLANK for c in range(256)).lower()


def plain(text: str | None) -> bytes:
    """The text's terms in UTF-8, blanks around and between them."""
    return b" " + (text or "").encode("utf-8", "replace").translate(PLAIN) + b" "


@dataclass
class Items:
    """A block of items: its automaton and, per term, the places of the items that hold it."""

    automaton: ahocorasick.Automaton
    places: np.ndarray  # of the items, term after term
    starts: np.ndarray  # where each term's places begin; one more at the end
    count: int

    def found(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The terms that occur in a plain text, and how often."""
        hits = map(itemgetter(1), self.automaton.iter(text.decode("latin-1")))
        return np.unique(np.fromiter(hits, np.int64), return_counts=True)


def items_of(texts: list[str]) -> Items:
    """The automaton of all terms of the items' texts."""
    holders: dict[bytes, list[int]] = defaultdict(list)
    for place, text in enumerate(texts):
        for term in dict.fromkeys(plain(text).split()):
            holders[term].append(place)
    automaton = ahocorasick.Automaton()
    for i, term in enumerate(holders):
        automaton.add_word(f" {term.decode('latin-1')} ", i)
    if holders:
        automaton.make_automaton()
    sizes = [len(p) for p in holders.values()]
    return Items(automaton, np.array([p for h in holders.values() for p in h], np.int64),
                 np.cumsum([0, *sizes]), len(texts))


def corpus_counts(docs: DataFrame, items, terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all of them, and documents with each of the items' terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, with_term = items.value, np.zeros(terms + 2, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                text = plain(text)
                n = len(text.split())
                with_term[block.found(text)[0]] += 1
                with_term[-2:] += (n > 0, n)
        seen = np.flatnonzero(with_term)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(with_term[seen])], ["term", "n"])

    total = np.zeros(terms + 2, np.int64)
    for r in (docs.select("text").mapInArrow(count, "term bigint, n bigint")
              .groupBy("term").agg(F.sum("n").alias("n")).collect()):  # at most a row a term
        total[r.term] = r.n
    return int(total[-2]), int(total[-1]), total[:-2]


def best(rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` highest scores of each item, equal ones by ascending id."""
    rows = rows.sort_by([("item", "ascending"), ("score", "descending"), ("id", "ascending")])
    item = rows["item"].to_numpy()
    first = np.searchsorted(item, item)
    return rows.filter(pa.array(np.arange(len(item)) - first < k))


def score_block(docs: DataFrame, items, weights: np.ndarray, n_docs: int, n_terms: int,
                k: int) -> DataFrame:
    """``(item, score, id)``: the best documents of each task for every item of a block."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, top = items.value, None
        enough = np.ones(block.count, np.int64)  # the score that a document needs to matter
        sizes = np.diff(block.starts)
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches
                      for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            item, row, scores = [], [], []
            for i, text in enumerate(batch["text"].to_pylist()):
                text = plain(text)
                terms, tf = block.found(text)
                if not len(terms):
                    continue
                m = 10 + 90 * len(text.split()) * n_docs // n_terms
                adds = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
                held = np.repeat(block.starts[terms] - np.cumsum(sizes[terms]) + sizes[terms],
                                 sizes[terms]) + np.arange(sizes[terms].sum())
                total = np.zeros(block.count, np.int64)
                np.add.at(total, block.places[held], np.repeat(adds, sizes[terms]))
                good = np.flatnonzero(total >= enough)
                item.append(good)
                row.append(np.full(len(good), i))
                scores.append(total[good])
            if not item:
                continue
            ids = batch["id"].take(pa.array(np.concatenate(row)))
            new = pa.table({"item": np.concatenate(item), "score": np.concatenate(scores), "id": ids})
            top = best(new if top is None else pa.concat_tables([top, new]), k)
            places, first, n = np.unique(top["item"].to_numpy(), return_index=True, return_counts=True)
            full = n == k
            enough[places[full]] = top["score"].to_numpy()[first[full] + k - 1]
        if top is not None:
            yield from top.combine_chunks().to_batches()

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(score, f"item bigint, score bigint, id {kind}")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id",
           text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
           block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` best documents of every item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = queries.groupBy(F.col(item_col).alias("item_id")).agg(
        F.array_join(F.sort_array(F.collect_set(F.col(item_text_col).cast("string"))), "\n")
        .alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / block_bytes)
    found = None
    for block in range(blocks):
        part = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        items = items_of([r.text for r in part])
        terms = len(items.starts) - 1
        if not terms:
            continue
        sent = spark.sparkContext.broadcast(items)
        n_docs, n_terms, with_term = corpus_counts(docs, sent, terms)
        if not n_docs:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1)))
                            for df in with_term], np.int64)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(part)],
                                      f"item bigint, item_id {texts.schema['item_id'].dataType.simpleString()}")
        scored = score_block(docs, sent, weights, n_docs, n_terms, k)
        # Best of many tasks first, then best of all, so that no task takes an item's every row.
        for group in (["item", F.pmod(F.xxhash64("id"), F.lit(64))], ["item"]):
            order = Window.partitionBy(*group).orderBy(F.desc("score"), F.col("id").asc_nulls_last())
            scored = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        named = scored.join(F.broadcast(names), "item").select(
            "item_id", "rank", F.col("id").alias("doc_id"), "score")
        found = named if found is None else found.unionByName(named)
    if found is None:
        return docs.limit(0).crossJoin(texts.select("item_id").limit(0)).select(
            "item_id", F.lit(0).alias("rank"), F.col("id").alias("doc_id"),
            F.lit(0).cast("bigint").alias("score"))
    return found
