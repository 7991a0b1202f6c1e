"""N-gram Jaccard join: documents whose sets of word shingles overlap, by a grouped prefix join.

Put all shingles into one order. Two sets that overlap enough share a shingle among the first few
of each, their prefixes, so only those are joined. Documents with equal sets are one member, and
members with the same prefix and size are one group: groups meet over the shingles of their
prefixes, pairs of groups are filtered by size and by the place of the shingle that they share,
and only then are they expanded and their members' whole sets compared.

Very frequent shingles come last in the order, so passages that many documents repeat stay out of
the prefixes. Any fixed list of them gives a right order; it holds the most frequent shingles of
the corpus up to a bound, as every task needs it.

Families of near copies share all their shingles. So groups are first compared with one leader for
each shingle, the one with the fewest shingles of its own, and then with one drawn from the largest
component. Only pairs whose members are still in different components are left, and of these every
one is compared: no link is lost. A sketch of each whole set rules most pairs out before the sets
are read: the parity of its shingles in 512 cells differs in no more cells than the sets differ in
shingles. Where frequent shingles are part of a prefix, it already filters the groups that meet.

Shingles are known by 64-bit hashes. Defined cases: a text of fewer words than a shingle has one,
its whole sequence; a null text or one without words has none and links with nothing; rows with a
null id are compared too but name a component only if all its ids are null; repeated rows each get
a row; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.joins import broadcast_if_small
from farebox.session import work_dir

from .simhash import components

SHINGLE_WORDS = 4
PERCENT = 85
#: A shingle in the prefixes of more documents than this may be put last.
FREQUENT = 50
#: Most frequent shingles put last (8 bytes each, sent to every task).
MAX_FREQUENT = 2_000_000
BYTES_AT_ONCE = 1 << 20
COUNTED_AT_ONCE = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of a 64-bit integer spread over all others (a bijection)."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x


SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LETTERS = mixed(np.arange(1, 257, dtype=np.uint64))
LETTERS[65:91] = LETTERS[97:123]  # A-Z count as a-z
STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of some bytes begin, and their hashes; a few bytes at a time."""
    begins, hashes, at = [], [], 0
    while at < len(data):
        end = min(at + BYTES_AT_ONCE, len(data))
        while end < len(data) and not (gap := SPACE[data[end:end + BYTES_AT_ONCE]]).any():
            end += len(gap)
        if end < len(data):
            end += int(gap.argmax())
        part = data[at:end]
        filled = np.flatnonzero(~SPACE[part])
        if len(filled):
            first = np.flatnonzero(np.diff(filled, prepend=-2) > 1)
            sizes = np.diff(first, append=len(filled))
            place = np.arange(len(filled)) - np.repeat(first, sizes)
            powers = np.cumprod(np.full(sizes.max(), STEP))
            begins.append(filled[first] + at)
            hashes.append(mixed(np.add.reduceat(LETTERS[part[filled]] * powers[place], first)))
        at = end
    if not begins:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(begins), np.concatenate(hashes)


def shingle_sets(texts: list[str | None], size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text the ascending hashes of its distinct shingles."""
    at = 0
    while at < len(texts):
        encoded, total = [], 0
        while at < len(texts) and (not encoded or total < BYTES_AT_ONCE):
            encoded.append((texts[at] or "").encode("utf-8", "replace"))
            total += len(encoded[-1])
            at += 1
        begins, words = word_hashes(np.frombuffer(b"\n".join(encoded), np.uint8))
        ends = np.cumsum([len(t) + 1 for t in encoded])
        bounds = [0, *np.searchsorted(begins, ends).tolist()]
        runs = chained(words, size)
        for start, end in zip(bounds, bounds[1:]):
            if 0 < end - start < size:
                yield chained(words[start:end], end - start)
            else:
                yield np.unique(runs[start:max(end - size + 1, start)])


def chained(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words."""
    n = max(len(words) - size + 1, 0)
    joined = np.full(n, size, np.uint64)
    for i in range(size):
        joined = mixed(joined + words[i:n + i])
    return joined


def prefix_length(n: int, percent: int = PERCENT) -> int:
    """How many first shingles of a set of ``n`` are enough to meet every set that links."""
    return n - -(-percent * n // 100) + 1 if n else 0


def parity(found: np.ndarray, n_cells: int = 512) -> np.ndarray:
    """Whether each cell, dealt by the hashes' last bits, holds an odd number of them."""
    cells = np.bincount((found & np.uint64(n_cells - 1)).astype(np.int64), minlength=n_cells) & 1
    return np.packbits(cells.astype(np.uint8)).view(np.int64)


def frequent_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """The most frequent shingles, ascending, by lossy counting.

    A task counts about a million shingles at a time and passes on those that occur again among
    them, so what is shuffled are repeated shingles, and a count is short by one a time at most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0

        def counts() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(found[n > 1].view(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])

        for batch in batches:
            for found in shingle_sets(batch["text"].to_pylist(), size):
                held.append(found)
                total += len(found)
                if total > COUNTED_AT_ONCE:
                    yield counts()
                    held, total = [], 0
        if held:
            yield counts()

    found = (docs.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle")
             .agg(F.sum("n").alias("n")).where(F.col("n") > FREQUENT)
             .orderBy(F.desc("n"), "shingle").limit(MAX_FREQUENT).select("shingle").toArrow())
    return np.sort(found["shingle"].to_numpy().view(np.uint64))


def prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``(id, text_hash, n, whole, alike, prefix, sketch, crowded)`` for every document: its number
    of shingles, a digest of their set, one of size and prefix, the prefix, the parity sketch, and
    whether frequent shingles are part of the prefix."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, size))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.append(frequent.value, np.uint64(2**64 - 1))
        for batch in batches:
            n, whole, alike, first, sketches, crowded = [], [], [], [], [], []
            for found in shingle_sets(batch["text"].to_pylist(), size):
                late = last[np.searchsorted(last, found)] == found
                length = prefix_length(len(found), percent)
                prefix = np.concatenate([found[~late], found[late]])[:length]
                sketches.append(parity(found))
                crowded.append(bool(length > len(found) - late.sum()))
                n.append(len(found))
                whole.append(xxhash.xxh3_128_digest(found.tobytes()))
                alike.append(xxhash.xxh3_128_digest(prefix.tobytes(), seed=len(found)))
                first.append(prefix.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_hash"], pa.array(n, pa.int64()), pa.array(whole, pa.binary()),
                 pa.array(alike, pa.binary()), pa.array(first, pa.list_(pa.int64())),
                 pa.array(sketches, pa.list_(pa.int64())), pa.array(crowded, pa.bool_())],
                ["id", "text_hash", "n", "whole", "alike", "prefix", "sketch", "crowded"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"id {kind}, text_hash bigint, n bigint, whole binary, "
                                   "alike binary, prefix array<bigint>, sketch array<bigint>, "
                                   "crowded boolean")


def whole_sets(docs: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """``(key, n, cells, shingles)`` of the given members, read from the text of one document each:
    the number of shingles, their parity in one to two cells a shingle, and the whole set."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch["text"].to_pylist(), size))
            cells = [parity(x, max(64, 1 << len(x).bit_length())) for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(map(len, found), pa.int64()), pa.array(cells, pa.list_(pa.int64())),
                 pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64()))],
                ["key", "n", "cells", "shingles"])

    wanted = broadcast_if_small(members.select("key", F.col("id").alias("its_id"),
                                               F.col("text_hash").alias("its_hash")))
    return (docs.join(wanted, (F.col("text_hash") == F.col("its_hash"))
                      & F.col("id").eqNullSafe(F.col("its_id"))).select("key", "text")
            .mapInArrow(sets, "key bigint, n bigint, cells array<bigint>, shingles array<bigint>").dropDuplicates(["key"]))


def enough(shared: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` that share so many reach the percentage of their union."""
    return (100 + percent) * shared >= percent * (n + m)


def sketches_allow(n: Column, sketch: Column, m: Column, other: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` with these sketches can share enough."""
    differ = sum(F.bit_count(sketch[i].bitwiseXOR(other[i])) for i in range(8))
    return enough((n + m - differ) / 2, n, m, percent)


def may_link(percent: int) -> Column:
    """Whether a group and its ``other`` can share enough, if they meet at their first common
    shingle: by their sizes, by what comes from that shingle on, and by their sketches."""
    n, m = F.col("n"), F.col("other.n")
    behind = F.least(n - F.col("place"), m - F.col("other.place"))
    return enough(behind, n, m, percent) & F.coalesce(
        sketches_allow(n, F.col("sketch"), m, F.col("other.sketch"), percent), F.lit(True))


def cells_allow(a: str, b: str, percent: int) -> Column:
    """Whether the sets of ``a`` and ``b`` can share enough, by the parity of their cells.

    Sets that may link have equally many cells or one has twice as many, whose halves add up to
    the cells of the other.
    """
    fewer = F.least(F.size(f"{a}.cells"), F.size(f"{b}.cells"))

    def folded(cells: Column) -> Column:
        halves = F.zip_with(F.slice(cells, 1, fewer), F.slice(cells, fewer + 1, fewer),
                            lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(cells) == fewer, cells).when(F.size(cells) == 2 * fewer, halves)

    differ = F.aggregate(
        F.zip_with(folded(F.col(f"{a}.cells")), folded(F.col(f"{b}.cells")),
                   lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return F.coalesce(enough((n + m - differ) / 2, n, m, percent), F.lit(True))


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets overlap enough.

    A set moves with each of its pairs, so pairs are first compared by cells, a small part of it.
    """
    cells_a, cells_b = (sets.select(F.col("key").alias(c), F.struct("n", "cells").alias(f"cells_{c}"))
                        for c in "ab")
    pairs = (pairs.join(cells_a, "a").join(cells_b, "b")
             .where(cells_allow("cells_a", "cells_b", percent)).select("a", "b"))
    left, right = (sets.select(F.col("key").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
    both = pairs.join(left, "a").join(right, "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(enough(shared, F.size("of_a"), F.size("of_b"), percent)).select("a", "b")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``(id, n_shingles, component_id)`` per document.

    Documents link when their shingle sets share ``percent`` of their union or more;
    ``component_id`` is the smallest id reachable over links, the document's own included.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "jaccard")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"),
                       text.alias("text"))
    rows = saved(prefixes(docs, size, percent).withColumn("row", F.monotonically_increasing_id()),
                 "rows")
    filled = rows.where("n > 0")
    members = saved(filled.groupBy("whole").agg(F.min("row").alias("key"), F.min(
        F.struct("row", "id", "text_hash", "alike", "n", "sketch")).alias("first"),
        F.min("id").alias("least_id")).select("key", "whole", "least_id", "first.*"), "members")
    alone = (F.min("whole") == F.max("whole")) & F.bool_or("crowded")
    sketch = F.when(alone, F.any_value("sketch")).alias("sketch")
    groups = saved(filled.groupBy("alike").agg(
        F.min("row").alias("group"), F.any_value("n").alias("n"), (F.min("whole") < F.max("whole"))
        .alias("several"), sketch), "groups")
    grouped = saved(members.join(groups.select("alike", "group"), "alike")
                    .select("key", "group", "id", "text_hash", "n", "sketch"), "grouped")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        a, b = (grouped.select(F.col("key").alias(c), F.struct("n", "sketch").alias(f"of_{c}"))
                for c in "ab")
        possible = sketches_allow(*[F.col(c) for c in ("of_a.n", "of_a.sketch", "of_b.n", "of_b.sketch")],
                                  percent)
        pairs = saved(pairs.distinct().join(a, "a").join(b, "b").where(possible).select("a", "b"),
                      f"pairs-{name}")
        keys = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        sets = saved(whole_sets(docs, grouped.join(keys, "key"), size), f"sets-{name}")
        return saved(linked(pairs, sets, percent), f"links-{name}")

    def still_apart(found: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """Each member's component, and the places of shingles that join several components."""
        roots = components(found)
        parts = saved(grouped.join(roots, F.col("key") == F.col("node"), "left")
                      .select("key", "group", F.coalesce("root", "key").alias("part")), f"parts-{name}")
        apart = meeting.join(parts.select("group", "part").distinct(), "group")
        largest = (apart.groupBy("shingle", "part").count().groupBy("shingle")
                   .agg(F.max_by("part", F.struct("count", "part")).alias("largest"),
                        F.count("*").alias("parts")).where("parts > 1").select("shingle", "largest"))
        return parts, saved(apart.join(largest, "shingle"), f"apart-{name}")

    # Prefixes are most of the data: they move once to their groups and once to their shingles.
    # Members of one group meet at its first shingle, also if no other group has it.
    same = Window.partitionBy("shingle")
    inside = F.max(F.col("several") & (F.col("place") == 0)).over(same)
    prefix = rows.select(F.col("row").alias("group"), "prefix")
    meeting = saved(groups.drop("alike").join(prefix, "group")
                    .select("group", "n", "sketch", "several", F.posexplode("prefix").alias("place", "shingle"))
                    .withColumns({"count": F.count("*").over(same), "inside": inside})
                    .where("count > 1 or inside").select("shingle", "group", "n", "sketch", "place"), "meeting")
    alone = meeting.groupBy("group", "n").count().select(
        "group", (F.col("n") * (100 - percent) / 100 - F.col("count")).alias("alone"))
    side = F.struct("group", "n", "place", "sketch")
    leaders = (meeting.join(alone, "group").groupBy("shingle")
               .agg(F.min_by(side, F.struct("alone", "group")).alias("other")))
    met = (meeting.join(leaders, "shingle").where((F.col("group") != F.col("other.group"))
                                                  & may_link(percent))
           .select(F.col("other.group").alias("a"), F.col("group").alias("b")))
    inside = grouped.where("key <> group").select(F.col("group").alias("a"), F.col("key").alias("b"))
    found = verified(met.union(inside), "with-leaders")

    _, apart = still_apart(found, "once")
    drawn = apart.where("part = largest").groupBy("shingle").agg(
        F.min_by(side, F.xxhash64("group", "shingle")).alias("other"))
    met = (apart.where("part <> largest").join(drawn, "shingle").where(may_link(percent))
           .select(F.col("other.group").alias("a"), F.col("group").alias("b")))
    found = saved(found.union(verified(met.where("a <> b"), "with-drawn")), "links-so-far")

    parts, apart = still_apart(found, "twice")
    other = apart.where("part <> largest").select("shingle", F.col("part").alias("other_part"),
                                                  side.alias("other"))
    once = (F.col("part") == F.col("largest")) | (F.col("part") < F.col("other_part"))
    left = (apart.join(other, "shingle")
            .where(once & (F.col("part") != F.col("other_part")) & may_link(percent))
            .select("group", "part", F.col("other.group").alias("other_group"), "other_part").distinct())
    pairs = (left.join(parts.withColumnRenamed("key", "a"), ["group", "part"])
             .join(parts.select(F.col("key").alias("b"), F.col("group").alias("other_group"),
                                F.col("part").alias("other_part")), ["other_group", "other_part"]))
    more = verified(pairs.select("a", "b"), "of-others")

    roots = components(found.union(more))
    named = members.join(roots, F.col("key") == F.col("node"), "left").select(
        "whole", "least_id", F.coalesce("root", "key").alias("root"))
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    names = named.join(least, "root").select("whole", "component_id")
    return (rows.join(names, "whole", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
                    .alias("component_id")))
