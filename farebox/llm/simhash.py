"""SimHash near-duplicate groups by a binary trie self-join.

Every text gets a 64-bit fingerprint of its word shingles; two fingerprints link when
they differ in at most ``max_bits`` bits, and linked documents form a component.

The join walks a binary trie against itself. Two fingerprints within ``max_bits`` agree
fully on at least one of ``max_bits + 1`` bit blocks, so the trie is built once per block
with that block first: the walk starts at the nodes one block deep, paired with
themselves, descends both sides of a node pair together, adds up the bits in which they
differ and drops the pair once the budget is spent. Nodes spread over the cluster by
their block value.

A node with more fingerprints than ``node_limit`` (a large family of near copies) is too
much for one task. Its fingerprints are joined exactly through their one-bit neighbours
instead: two fingerprints are within two bits if and only if some value is within one
bit of both, and at most 65 fingerprints share such a value.

Components come from repeated star contraction over distinct fingerprints: exact copies
are one fingerprint and never multiply links.

Defined cases: null texts are empty; texts without words have fingerprint zero, linked
like any other; rows with a null id are grouped too but never name a component unless
all its ids are null; repeated rows each get a row; an input column named like an output
column is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import work_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
NODE_LIMIT = 1000
SEED = 42
BITS = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as an unsigned 64-bit integer."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents with ``fp``, their fingerprint as a signed long, in place of the text."""

    @F.pandas_udf("bigint")
    def fp(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            values = [fingerprint(t, shingle_words) for t in batch]
            yield pd.Series(np.array(values, dtype=np.uint64).view(np.int64))

    return docs.withColumn("fp", fp(F.col(text_col).cast("string"))).drop(text_col)


def trie_links(values: np.ndarray, first_bits: int, max_bits: int) -> np.ndarray:
    """Index pairs of sorted distinct uint64 ``values`` that link below their block nodes.

    The walk holds node pairs as ranges of ``values``: all pairs of one depth advance in
    one step. A node's children are its values with the next bit clear and set.
    """
    heads = np.flatnonzero(np.r_[True, np.diff(values >> np.uint64(BITS - first_bits)) != 0])
    ends = np.r_[heads[1:], len(values)]
    many = ends - heads > 1
    a0, a1 = heads[many], ends[many]
    b0, b1, spent = a0, a1, np.zeros(len(a0), dtype=np.int64)
    for depth in range(first_bits, BITS):
        bit = np.uint64(BITS - 1 - depth)
        ones = np.r_[0, np.cumsum((values >> bit) & np.uint64(1))].astype(np.int64)
        a_mid, b_mid = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = a0 == b0
        children = [(a0, a_mid, b0, b_mid, spent), (a_mid, a1, b_mid, b1, spent),
                    (a0, a_mid, b_mid, b1, spent + 1),
                    tuple(x[~same] for x in (a_mid, a1, b0, b_mid, spent + 1))]
        a0, a1, b0, b1, spent = (np.concatenate(x) for x in zip(*children))
        live = (a1 > a0) & (b1 > b0) & (spent <= max_bits) & ((a0 != b0) | (a1 - a0 > 1))
        a0, a1, b0, b1, spent = (x[live] for x in (a0, a1, b0, b1, spent))
    return np.column_stack([a0, b0])


def connecting(pairs: np.ndarray, n: int) -> np.ndarray:
    """Fewer pairs that connect the same indices: each index with its component's least."""
    least = np.arange(n)
    while True:
        before = least.copy()
        low = np.minimum(least[pairs[:, 0]], least[pairs[:, 1]])
        np.minimum.at(least, pairs[:, 0], low)
        np.minimum.at(least, pairs[:, 1], low)
        least = least[least]
        if np.array_equal(least, before):
            joined = np.flatnonzero(least != np.arange(n))
            return np.column_stack([least[joined], joined])


def links(distinct: DataFrame, max_bits: int = MAX_BITS,
          node_limit: int = NODE_LIMIT) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints ``fp``, enough to connect every pair
    within ``max_bits``; crowded trie nodes need ``max_bits`` of 2 or less."""
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    blocks = max_bits + 1
    width = BITS // blocks
    turned = [F.struct(
        F.lit(i).alias("turn"),
        (F.shiftleft("fp", i * width).bitwiseOR(F.shiftrightunsigned("fp", BITS - i * width))
         if i else F.col("fp")).alias("value")) for i in range(blocks)]
    nodes = (distinct.select("fp", F.explode(F.array(*turned)).alias("t"))
             .select("fp", "t.turn", "t.value",
                     F.shiftrightunsigned("t.value", BITS - width).alias("node")))
    sizes = nodes.groupBy("turn", "node").count().where("count > 1")
    shared = nodes.join(sizes, ["turn", "node"])

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            piece = batch["members"].str.len().pow(2).cumsum() // node_limit ** 2
            for (turn, _), rows in batch.groupby(["turn", piece]):
                values = np.sort(np.concatenate(rows["members"].to_numpy())
                                 .astype(np.int64).view(np.uint64))
                pairs = values[connecting(trie_links(values, width, max_bits), len(values))]
                left, right = np.uint64(turn * width), np.uint64((BITS - turn * width) % BITS)
                back = (pairs >> left) | (pairs << right) if turn else pairs
                yield pd.DataFrame(back.view(np.int64), columns=["a", "b"])

    walked = (shared.where(F.col("count") <= node_limit)
              .groupBy("turn", "node").agg(F.collect_list("value").alias("members"))
              .select("turn", "members").mapInPandas(walk, "a bigint, b bigint"))
    near = F.array(F.col("fp"), *(F.col("fp").bitwiseXOR(F.lit((1 << i) if i < 63 else -(1 << 63)))
                                  for i in range(BITS)))
    crowded = (shared.where(F.col("count") > node_limit).select("fp").distinct()
               .select("fp", F.explode(near).alias("near")))
    if max_bits < 2:
        crowded = crowded.where(F.lit(max_bits == 1))
        met = crowded.select("fp", F.col("near").alias("b")).join(
            distinct.select(F.col("fp").alias("b")), "b").select(F.col("fp").alias("a"), "b")
    else:
        met = (crowded.groupBy("near").agg(F.min("fp").alias("a"), F.collect_set("fp").alias("all"))
               .select("a", F.explode("all").alias("b")))
    return walked.unionByName(met).where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links: root is its component's least node.

    Alternates two contractions until the links stop changing: each node's larger
    neighbours, then its smaller ones, are linked to its least neighbour. The number of
    passes grows with the logarithm of the longest chain. Each pass is written to the
    shared folder, so a lost executor repeats one pass at most.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    current = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "links-0")
    before, step = mark(current), 0
    while before[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                             F.col("m").alias("b"))
                 .distinct())
        large = saved(large, f"large-{step}")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m").select(F.col("b").alias("a"),
                                                               F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        step += 1
        current = saved(small, f"links-{step}")
        now = mark(current)
        if now == before:
            break
        before = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    node_limit: int = NODE_LIMIT) -> DataFrame:
    """``(id, fingerprint, component_id)`` per document.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest id
    reachable over links, the document's own included.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "fingerprints")
    fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                 "text", shingle_words).write.parquet(folder + "/fp")
    prints = spark.read.parquet(folder + "/fp")
    distinct = prints.groupBy("fp").agg(F.min("id").alias("least_id"))
    roots = components(links(distinct.select("fp"), max_bits, node_limit))
    grouped = (distinct.join(roots, distinct.fp == roots.node, "left")
               .select("fp", "least_id", F.coalesce("root", "fp").alias("root")))
    names = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = grouped.join(names, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
