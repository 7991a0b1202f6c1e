"""Language-model scores of whole documents by a Katz backoff bigram model.

A word pair seen in training keeps its discounted share of its history's count; an unseen
pair backs off to the single word, scaled so that every history's probabilities sum to
exactly one; an unseen word is one more type of the single-word model. Discounts follow
Good-Turing from the counts of counts of the whole training corpus.

Counts grow with the corpus, so no task ever holds the model. Documents are cut into
blocks of bounded size, stored once in a table bucketed by block. A block's distinct keys
(words, word pairs, histories) go to the partitions that own them, already summed within
the block; each partition adds up what all blocks sent and answers every block in the
order of its keys. Keys are spread by hash, so a word that fills a third of the corpus
costs one entry per block like any other.

Defined cases: a null text is empty (its only token is the end); a null in the training
mark counts as false; repeated rows are scored, and learned from, one by one; without any
training document every word is unseen and has probability one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import work_dir

BLOCK_CHARS = 4_000_000
#: Counts up to this one are discounted.
LARGEST_DISCOUNTED = 5
END = b""
ANSWER = "block bigint, kind string, part int, answer binary"


def pack(values: np.ndarray) -> bytes:
    """An array's bytes, all first bytes first: small numbers leave long runs of zeros."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class Words(dict):
    """Numbers words in the order of their first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        return n


def make_blocks(batches: Iterator[pd.DataFrame], block_chars: int) -> Iterator[pd.DataFrame]:
    """Blocks of documents as word numbers, with each word's 64-bit hash."""
    first, seq = TaskContext.get().partitionId() << 24, 0
    for batch in batches:
        sizes = batch["text"].str.len().fillna(0)
        for _, rows in batch.groupby((sizes.cumsum() // block_chars).to_numpy()):
            words = Words({END: 0})
            texts = [np.fromiter(map(words.__getitem__, (t or "").encode().lower().split()),
                                 np.uint32) for t in rows["text"]]
            tokens = np.concatenate([x for t in texts for x in (t, np.zeros(1, np.uint32))])
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
            yield pd.DataFrame({
                "block": [first + seq], "ids": [rows["id"].tolist()],
                "train": [rows["train"].tolist()], "sizes": [[len(t) + 1 for t in texts]],
                "tokens": [pack(tokens)], "words": [pack(hashes)]})
            seq += 1


class Block:
    """One block's tokens, word pairs and the keys under which they are counted."""

    def __init__(self, row):
        self.id, self.ids, self.sizes = row.block, row.ids, np.array(row.sizes)
        self.tokens = unpack(row.tokens, "<u4").astype(np.int64)
        self.hashes = unpack(row.words, "<u8")
        self.train = np.repeat(np.array(row.train, dtype=bool), self.sizes)
        history = np.r_[0, self.tokens[:-1]]  # a text starts after the end of another
        pairs, self.pair_of = np.unique(history * len(self.hashes) + self.tokens,
                                        return_inverse=True)
        self.history, self.word = np.divmod(pairs, len(self.hashes))
        mixed = (self.hashes[self.history] * np.uint64(0x9E3779B97F4A7C15)
                 + self.hashes[self.word]) * np.uint64(0xD6E8FEB86659FD93)
        self.keys = {"word": self.hashes, "pair": mixed ^ (mixed >> np.uint64(32))}
        self.keys["history"] = self.hashes

    def counts(self, kind: str) -> np.ndarray:
        """Training counts by key."""
        of = self.tokens if kind == "word" else self.pair_of
        return np.bincount(of[self.train], minlength=len(self.keys[kind])).astype("<u4")

    def sent(self, kind: str, values: np.ndarray, parts: int) -> pd.DataFrame:
        """Rows that carry the keys, sorted, and their values to the keys' partitions."""
        keys = self.keys[kind]
        order = np.argsort(keys)
        cuts = np.searchsorted(keys[order], edges(parts))
        rows = [(self.id, kind, p, pack(np.diff(keys[at], prepend=np.uint64(0))),
                 pack(np.ascontiguousarray(values[at])))
                for p, at in enumerate(np.split(order, cuts)) if len(at)]
        return pd.DataFrame(rows, columns=["block", "kind", "part", "keys", "values"])

    def received(self, answers, kind: str, dtype: str) -> np.ndarray:
        """The answers to ``sent``, in the order of the block's keys."""
        got = sorted((p, a) for k, p, a in zip(answers.answer_kinds, answers.answer_parts,
                                               answers.answer_answers) if k == kind)
        out = np.empty(len(self.keys[kind]), dtype)
        out[np.argsort(self.keys[kind])] = np.concatenate([unpack(a, dtype) for _, a in got])
        return out


def edges(parts: int) -> np.ndarray:
    """The keys at which partitions 1, 2, ... start."""
    return np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)


def count_keys(group: pd.DataFrame) -> pd.DataFrame:
    """Add up the counts of a partition's keys and answer every block.

    An answer is twice the total, plus one for the first block that sent the key: summing
    over such blocks visits each key once. A last row has the counts of counts.
    """
    keys = [np.cumsum(unpack(k, "<u8"), dtype=np.uint64) for k in group["keys"]]
    distinct, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    counts = np.concatenate([unpack(v, "<u4") for v in group["values"]])
    totals = np.bincount(at, counts, len(distinct)).astype("<u8")
    answer = 2 * totals[at]
    answer[first] += np.uint64(1)
    ends = np.cumsum([len(k) for k in keys])[:-1]
    out = group[["block", "kind", "part"]].assign(
        answer=[pack(np.ascontiguousarray(a)) for a in np.split(answer, ends)])
    stats = np.bincount(np.minimum(totals, LARGEST_DISCOUNTED + 2).astype(np.int64),
                        minlength=LARGEST_DISCOUNTED + 3).astype("<u8")
    stats[0] = totals.sum()  # unseen keys are no types
    out.loc[len(out)] = [-1, group["kind"].iloc[0], group["part"].iloc[0], stats.tobytes()]
    return out


def add_shares(group: pd.DataFrame) -> pd.DataFrame:
    """Add up the pairs of numbers that blocks sent for a partition's histories."""
    keys = [np.cumsum(unpack(k, "<u8"), dtype=np.uint64) for k in group["keys"]]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    values = np.concatenate([unpack(v, "<c8") for v in group["values"]])
    totals = (np.bincount(at, values.real, len(distinct))
              + 1j * np.bincount(at, values.imag, len(distinct))).astype("<c8")[at]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    return group[["block", "kind", "part"]].assign(
        answer=[pack(np.ascontiguousarray(a)) for a in np.split(totals, ends)])


def discounts(n: np.ndarray) -> np.ndarray:
    """Katz's factors for counts 0 to LARGEST_DISCOUNTED + 1 from the counts of counts ``n``.

    Where the corpus is too small for a factor between 0 and 1, half a count is taken off.
    """
    k = LARGEST_DISCOUNTED
    out = np.ones(k + 2)
    rest = (k + 1) * n[k + 1] / n[1] if n[1] else 1.0
    for r in range(1, k + 1):
        share = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        factor = (share - rest) / (1 - rest) if rest < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return out


class Model:
    """The corpus-wide numbers: totals and discounts of words and pairs."""

    def __init__(self, words: np.ndarray, pairs: np.ndarray):
        self.total, self.types = int(words[0]), int(words[1:].sum())
        self.word_factor, self.pair_factor = discounts(words), discounts(pairs)
        kept = self.word_factor[1:-1] * np.arange(1, LARGEST_DISCOUNTED + 1)
        lost = (np.arange(1, LARGEST_DISCOUNTED + 1) - kept) @ words[1:-2]
        self.unseen = max(float(lost), 0.5)  # some count is always left for unseen words
        self.scale = self.total - float(lost) + self.unseen

    def discounted(self, counts: np.ndarray, factor: np.ndarray) -> np.ndarray:
        return counts * factor[np.minimum(counts, LARGEST_DISCOUNTED + 1)]

    def word_share(self, counts: np.ndarray) -> np.ndarray:
        """Probability of words by their training counts."""
        seen = self.discounted(counts, self.word_factor)
        return np.where(counts > 0, seen, self.unseen) / self.scale

    def spared(self, b: Block, answers) -> np.ndarray:
        """Per history: the count its pairs lost to discounts, and their words' shares.

        Sums over the pairs that this block was the first to send.
        """
        words = b.received(answers, "word", "<u8") // 2
        pairs = b.received(answers, "pair", "<u8")
        counts, mine = (pairs // 2).astype(np.int64), (pairs % 2 == 1) & (pairs > 1)
        lost = (counts - self.discounted(counts, self.pair_factor)) * mine
        share = self.word_share(words.astype(np.int64))[b.word] * mine
        n = len(b.hashes)
        return (np.bincount(b.history, lost, n) + 1j * np.bincount(b.history, share, n)
                ).astype("<c8")

    def scores(self, b: Block, answers) -> pd.DataFrame:
        words = (b.received(answers, "word", "<u8") // 2).astype(np.int64)
        pairs = (b.received(answers, "pair", "<u8") // 2).astype(np.int64)
        spared = b.received(answers, "history", "<c8")
        lost, shares = spared.real.astype(float), spared.imag.astype(float)
        # A history whose pairs are all frequent loses no count; it gives up half of one.
        left = np.maximum(lost, 0.5)
        scale = words - lost + left
        weight = np.where(words > 0, left / scale / np.maximum(1 - shares, 1e-9), 1.0)
        share = self.word_share(words)
        seen = self.discounted(pairs, self.pair_factor) / scale[b.history]
        log_pair = np.log10(np.where(pairs > 0, seen, weight[b.history] * share[b.word]))
        base = np.log10((words + 1) / (self.total + self.types + 1))
        starts = np.r_[0, np.cumsum(b.sizes)[:-1]]
        add = lambda per_token: np.add.reduceat(per_token, starts)
        return pd.DataFrame({
            "id": b.ids, "n_tokens": b.sizes, "n_known": add((words > 0)[b.tokens].astype(int)),
            "train_tokens": self.total, "base_score": add(base[b.tokens]),
            "score": add(log_pair[b.pair_of])})


def score_documents(docs: DataFrame, train_mark: Column, id_col: str = "doc_id",
                    text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Score every text with a model of the texts whose ``train_mark`` is true.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one single-word model) and ``score``,
    both log10 probabilities of the text.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "language-model")
    id_type = docs.schema[id_col].dataType.simpleString()
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = 2 * buckets  # a partition's keys take a few times their size to add up
    table = f"language_model_blocks_{uuid.uuid4().hex}"
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                 F.coalesce(train_mark, F.lit(False)).alias("train"))
     .mapInPandas(lambda x: make_blocks(x, block_chars),
                  f"block bigint, ids array<{id_type}>, train array<boolean>, "
                  "sizes array<int>, tokens binary, words binary")
     .write.bucketBy(buckets, "block").option("path", f"{folder}/blocks").saveAsTable(table))
    blocks = spark.table(table)

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def with_answers(answers: DataFrame) -> DataFrame:
        packed = answers.groupBy("block").agg(
            *(F.collect_list(c).alias(f"answer_{c}s") for c in ("kind", "part", "answer")))
        return blocks.join(packed, "block")

    sent = "block bigint, kind string, part int, keys binary, values binary"

    def send_counts(batches):
        for batch in batches:
            for row in batch.itertuples():
                b = Block(row)
                for kind in ("word", "pair"):
                    yield b.sent(kind, b.counts(kind), parts)

    counted = saved(blocks.mapInPandas(send_counts, sent).groupBy("kind", "part")
                    .applyInPandas(count_keys, ANSWER), "counts")
    stats = {"word": np.zeros(LARGEST_DISCOUNTED + 3), "pair": np.zeros(LARGEST_DISCOUNTED + 3)}
    for r in counted.where("block = -1").collect():  # one short row a partition
        stats[r.kind] = stats[r.kind] + np.frombuffer(r.answer, "<u8")
    model = Model(stats["word"], stats["pair"])
    counted = counted.where("block >= 0")

    def send_spared(batches):
        for batch in batches:
            for row in batch.itertuples():
                b = Block(row)
                yield b.sent("history", model.spared(b, row), parts)

    def send_scores(batches):
        for batch in batches:
            for row in batch.itertuples():
                yield model.scores(Block(row), row)

    spared = saved(with_answers(counted).mapInPandas(send_spared, sent).groupBy("kind", "part")
                   .applyInPandas(add_shares, ANSWER), "histories")
    return (with_answers(counted.unionByName(spared))
            .mapInPandas(send_scores, f"id {id_type}, n_tokens bigint, n_known bigint, "
                                      "train_tokens bigint, base_score double, score double")
            .withColumnRenamed("id", id_col))
