"""Token files: ids of whole documents under one canonical Huffman code.

The code comes from the id counts of the whole corpus and no code word is longer than a
limit, so one table look-up decodes one id. A file is a Parquet table of independent
blocks in document order: the documents' ids and lengths, the code bits, and the bit
offset of every 256th token. From these offsets a block is decoded at many places at once.
The code itself (a length per token id) is stored beside the blocks; any reader rebuilds
the same code words from it.

Defined cases: a null text is empty, so its document holds the end id alone; repeated rows
are written one by one; documents with a null id come first; an empty table writes an
empty file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import work_dir

from .bpe import share_tokenizer, shared_encoder

END_ID = 2
MAX_CODE_BITS = 20
CHECKPOINT = 256
BLOCK_TOKENS = 1 << 19


def code_lengths(counts: np.ndarray, limit: int = MAX_CODE_BITS) -> np.ndarray:
    """Best code lengths up to a limit, by package-merge; 0 for ids that never occur."""
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    leaves = counts[used].astype(np.float64)
    packages, levels = np.empty(0), []
    for _ in range(limit):
        merged = np.concatenate([leaves, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(leaves))
        even = merged[order][:len(merged) // 2 * 2]
        packages = even[::2] + even[1::2]
    take = 2 * len(used) - 2
    for is_leaf in reversed(levels):
        n = int(is_leaf[:take].sum())
        lengths[used[:n]] += 1
        take = 2 * (take - n)
    return lengths


def code_words(lengths: np.ndarray) -> np.ndarray:
    """Canonical code words: shorter first, equal lengths in id order."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    step = np.uint64(1) << (64 - lengths[order].astype(np.uint64))
    starts = np.cumsum(step, dtype=np.uint64) - step
    words = np.zeros(len(lengths), dtype=np.uint64)
    words[order] = starts >> (64 - lengths[order].astype(np.uint64))
    return words


def write_bits(ids: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' code bits and the bit offset of every CHECKPOINT-th token."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    at = ends - size
    # Each code word lies in one or two 32-bit cells. No two share a bit, so adding them up
    # is exact.
    bits = words[ids] << (64 - (at & 31) - size).astype(np.uint64)
    cell, n = at >> 5, int(ends[-1] >> 5) + 3
    cells = (np.bincount(cell, (bits >> np.uint64(32)).astype(float), n)
             + np.bincount(cell + 1, (bits & np.uint64(0xFFFFFFFF)).astype(float), n))
    return cells.astype(">u4").tobytes(), at[::CHECKPOINT]


class Decoder:
    """Table-driven decoding: the next bits of the stream index the token they begin with."""

    def __init__(self, lengths: np.ndarray):
        self.bits = max(int(lengths.max(initial=1)), 1)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        self.ids = np.repeat(order, 1 << (self.bits - lengths[order].astype(np.int64)))
        self.ids = np.pad(self.ids, (0, (1 << self.bits) - len(self.ids)))
        self.lengths = lengths.astype(np.int64)

    def read(self, data: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """All ``n`` ids of a block; every step decodes one id after each checkpoint."""
        cells = np.frombuffer(data, ">u4").astype(np.uint64)
        at, out = checkpoints.astype(np.int64), np.zeros((CHECKPOINT, len(checkpoints)), np.uint32)
        last = (len(cells) - 2) * 32
        for step in range(min(n, CHECKPOINT)):
            cell = at >> 5
            window = (cells[cell] << np.uint64(32)) | cells[cell + 1]
            shift = (64 - self.bits - (at & 31)).astype(np.uint64)
            ids = self.ids[(window >> shift) & np.uint64((1 << self.bits) - 1)]
            out[step] = ids
            at = np.minimum(at + self.lengths[ids], last)
        return out.T.ravel()[:n]


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int = END_ID) -> None:
    """Encode every text, add ``end_id``, and write the token file in order of the ids.

    The ids are stored once between the two passes, as the code needs all counts before
    the first bit can be written.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer_path)
    id_type = docs.schema[id_col].dataType.simpleString()

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shared_encoder(shared.value)
        small = "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id) <= 1 << 16 else "<u4"
        for batch in texts:
            yield pd.Series([np.append(x, np.uint32(end_id)).astype(small).tobytes()
                             for x in encoder.encode(batch.tolist())], dtype=object)

    first = work_dir(spark, "token-ids")
    (docs.select(F.col(id_col).alias("id"), encode(F.col(text_col).cast("string")).alias("tokens"))
     .write.option("compression", "zstd").parquet(f"{first}/ids"))
    ids = spark.read.parquet(f"{first}/ids")
    vocabulary = max(shared_encoder(shared.value).tokenizer.get_vocab_size(), end_id + 1)
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["tokens"]), kind),
                                 minlength=vocabulary)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"token": seen, "n": total[seen]})

    counts = np.zeros(vocabulary, dtype=np.int64)
    for r in (ids.select("tokens").mapInPandas(count, "token bigint, n bigint")
              .groupBy("token").agg(F.sum("n").alias("n")).collect()):  # at most the vocabulary
        counts[r.token] = r.n
    lengths = code_lengths(counts)
    words = code_words(lengths)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = batch["tokens"].str.len() // np.dtype(kind).itemsize
            for _, rows in batch.groupby((sizes.cumsum() // BLOCK_TOKENS).to_numpy()):
                tokens = np.frombuffer(b"".join(rows["tokens"]), kind)
                data, checkpoints = write_bits(tokens, words, lengths)
                yield pd.DataFrame({
                    "part": [part], "start": [start], "n_tokens": [len(tokens)],
                    "ids": [rows["id"].tolist()], "sizes": [sizes[rows.index].tolist()],
                    "checkpoints": [checkpoints], "bits": [data]})
                start += len(tokens)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (ids.repartitionByRange(parts, "id").sortWithinPartitions("id")
     .mapInPandas(blocks, f"part int, start bigint, n_tokens bigint, ids array<{id_type}>, "
                          "sizes array<bigint>, checkpoints array<bigint>, bits binary")
     .write.option("compression", "none").parquet(f"{folder}/blocks"))
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").write.parquet(f"{folder}/code")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token file: ``id``, ``start`` (tokens before it) and ``tokens``
    (its ids as little-endian 32-bit integers)."""
    lengths = np.frombuffer(spark.read.parquet(f"{folder}/code").first()[0], np.uint8)
    blocks = spark.read.parquet(f"{folder}/blocks")
    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    before, total = {}, 0
    for r in (blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part")
              .collect()):  # one short row for each part written
        before[r.part], total = total, total + r.n

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = Decoder(lengths)
        for batch in batches:
            for b in batch.itertuples():
                ids = decoder.read(b.bits, np.asarray(b.checkpoints), b.n_tokens)
                ends = np.cumsum(b.sizes)
                yield pd.DataFrame({
                    "id": b.ids, "start": before[b.part] + b.start + ends - b.sizes,
                    "tokens": [x.astype("<u4").tobytes() for x in np.split(ids, ends[:-1])]})

    return blocks.mapInPandas(decode, f"id {id_type}, start bigint, tokens binary")
