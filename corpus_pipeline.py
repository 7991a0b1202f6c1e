"""The corpus pipeline: documents in, encoded training documents out.

Each stage takes ``(spark, docs, root)``, ``root`` being the folder of input tables, and
works on what the stage before it kept. Each returns the columns of the documents it was
given, whatever they are called, and changes no value; what it finds out about a document
for later use follows them as new columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import bpe, decontamination, jobs, language_id, quality_rules, simhash
from farebox.session import work_dir


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one struct, ``row``, out of reach of the columns that operators add."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def new_column(docs: DataFrame, name: str) -> str:
    """The name itself, or one ending in ``_new`` if the documents have such a column already."""
    return name + "_new" if name in {c.lower() for c in docs.columns} else name


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that no quality rule rejects."""
    return quality_rules.judge(whole_rows(docs), "row.text").where("kept").select("row.*")


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents in a recognised language and add it as ``lang_pred``.

    Texts without letters go, and so do documents labelled with one of the languages learned
    whose text is in another. A label that was not learned cannot be checked and stays.
    Without labels to learn from, every text with letters stays, its language ``und``.
    """
    model, name = jobs.language_classifier(docs), new_column(docs, "lang_pred")
    if model is None:
        return (docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
                .select(*[F.col(f"`{c}`") for c in docs.columns], F.lit(language_id.UNKNOWN).alias(name)))
    found = language_id.identify(whole_rows(docs), model, "row.text")
    mislabelled = F.col("row.lang").isin(model.languages) & (F.col("row.lang") != F.col("lang_pred"))
    return (found.where((F.col("lang_pred") != language_id.UNKNOWN) & ~F.coalesce(mislabelled, F.lit(False)))
            .select("row.*", F.col("lang_pred").alias(name)))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Ids may be null or shared, so every row is stored with a key of its own first. Null ids
    come last, and among equal ids the smallest key stays.
    """
    path = f"{work_dir(spark, 'keyed')}/docs"
    whole_rows(docs).withColumn("key", F.monotonically_increasing_id()).write.parquet(path)
    keyed = spark.read.parquet(path)
    order = F.struct(F.col("row.doc_id").isNull().alias("no_id"), "row.doc_id", "key")
    groups = simhash.near_duplicates(keyed.withColumn("order", order), "order", "row.text")
    first = groups.where("order.key = component_id.key").select("order.key")
    return keyed.join(first, "key", "left_semi").select("row.*")


def benchmark_free(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that repeat no benchmark item."""
    found = decontamination.find_contamination(
        whole_rows(docs), jobs.table(spark, root, "benchmark"), "row.doc_id", "row.text")
    return found.where(~F.col("contaminated")).select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with the token ids of their texts, ``ids``, and their number, ``n_tokens``.

    If a document has such a column itself, it stays and the new one's name ends in ``_new``.
    """
    ids, n_tokens = (new_column(docs, c) for c in ("ids", "n_tokens"))
    found = bpe.encode_texts(whole_rows(docs), bpe.tokenizer_file(jobs.WORD_TOKENIZER), "row.text")
    return found.select("row.*", F.col("ids").alias(ids), F.size("ids").cast("bigint").alias(n_tokens))


STAGES = [
    ("quality rules", good_quality),
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", benchmark_free),
    ("BPE encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages on the documents of a folder; each one's output is stored and read again."""
    folder = work_dir(spark, "corpus")
    docs = jobs.table(spark, root, "documents")
    for step, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{step}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
