"""The operators applied to a folder of tables: each job takes ``(spark, root)``."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import work_dir

from . import (bpe, chat_format, decontamination, html_text, jaccard_join, language_id,
               language_model, lexical_search, prefix_trie, quality_rules, simhash, token_counts,
               token_files)

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
#: Longest text, in tokens, that fits a training sequence.
SEQUENCE_TOKENS = 512
#: Width of a range of ids that is joined to one text.
IDS_AT_ONCE = 100_000
#: Documents whose id falls in this remainder are never learned from.
HELD_OUT_FOLDS, HELD_OUT = 5, 0


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(id_col: str, folds: int) -> Column:
    """A stable fold of a row: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return quality_rules.judge(docs).drop("text")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat benchmark items, and how many of their words do."""
    found = decontamination.find_contamination(
        table(spark, root, "documents").select("doc_id", "text"),
        table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit",
                        F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        "contaminated")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, root, "documents"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document, learned from six of seven folds."""
    docs, held_out = table(spark, root, "documents"), fold("doc_id", 7) == 2
    scores = language_model.score_documents(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def language_classifier(docs: DataFrame) -> language_id.LanguageModel | None:
    """A model learned from the labelled documents outside the held-out fold."""
    return language_id.train(docs.where(fold("doc_id", HELD_OUT_FOLDS) != HELD_OUT))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    docs = table(spark, root, "documents")
    return (language_id.identify(docs.select("doc_id", "text"), language_classifier(docs))
            .select("doc_id", (fold("doc_id", HELD_OUT_FOLDS) == HELD_OUT).alias("held_out"),
                    "lang_pred", "score"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, bpe.tokenizer_file(WORD_TOKENIZER))
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and sum up what can be read back from the result."""
    path = bpe.tokenizer_file(BYTE_TOKENIZER)
    read = chat_format.read_back(chat_format.format_conversations(turns, path), path)
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))


def joined_digests(ids: DataFrame, key: str, id_col: str) -> DataFrame:
    """``(key, sha256)``: the digest of each key's distinct ids, ascending and joined by commas.

    The ids of one key may be many, so they are joined in ranges of ids, which bounds every text,
    and the digest reads the ranges of a key one after another.
    """
    part = F.floor(F.col(id_col) / IDS_AT_ONCE).alias("part")
    texts = ids.groupBy(key, part).agg(F.array_join(F.transform(
        F.array_sort(F.collect_set(id_col)), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            keys, sums = [], []
            for k, text in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
                if state is None or k != last:
                    if state is not None:
                        keys.append(last)
                        sums.append(state.hexdigest())
                    last, state = k, hashlib.sha256(text.encode())
                else:
                    state.update(b"," + text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch["key"].type),
                                              pa.array(sums, pa.string())], ["key", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], batch["key"].type),
                                              pa.array([state.hexdigest()])], ["key", "sha256"])

    kind = ids.schema[key].dataType.simpleString()
    return (texts.withColumnRenamed(key, "key").repartition("key").sortWithinPartitions("key", "part")
            .select("key", "ids").mapInArrow(digest, f"key {kind}, sha256 string"))


def trie_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The prefix trie of conversations, with a digest of the conversations that end at a node."""
    nodes, ends = prefix_trie.build(turns, conversations)
    ended = joined_digests(ends, "opening", "conv_id").withColumnRenamed("key", "opening")
    return nodes.join(ended, "opening", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, root, "pages").select("page_id", "url", "html")
    return html_text.extract(pages).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a token file and sum up what is read back from it."""
    folder = work_dir(spark, "tokens")
    token_files.write_tokens(table(spark, root, "documents"), bpe.tokenizer_file(WORD_TOKENIZER),
                             folder)
    return token_files.read_tokens(spark, folder).select(
        F.col("id").alias("doc_id"), "start",
        (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, bpe.tokenizer_file(BYTE_TOKENIZER))
    return counted.select("doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(table(spark, root, "documents"), table(spark, root, "benchmark"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose word shingles overlap by 85 percent or more."""
    return jaccard_join.similar_documents(table(spark, root, "documents"))
