"""Language identification: known words first, shorter and shorter letter groups after.

Training counts the words of a bounded sample of labelled documents per language and
keeps the most frequent ones of each; the counts of their letter groups (1 to 4 letters, word
edges included) follow from them. A document's words are scored one by one: a known word
by its log frequency in each language, an unknown one by the longest letter groups of it
that are known. The highest total per language decides; its share of the likelihood of all
languages is the confidence, close to 1 for any text of some length.

The model has at most ``max_words`` words a language, so it may be sent to every task whatever the
size of the corpus. A task holds one text at a time as a Python string and the scores of about
50,000 words seen lately.

Defined cases: a text that is null or has no letter is ``und`` with score 0, and so is
every text when no labelled document exists; repeated rows are judged one by one; ties go
to the first language in alphabetical order; an input column named like an output column
is replaced.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
SAMPLE_DOCS = 2000
MAX_WORDS = 20_000
LONGEST = 4
CACHED_WORDS = 50_000


@dataclass
class LanguageModel:
    """Row numbers of known words and letter groups in ``scores`` (a column a language)."""

    languages: list[str]
    word_rows: dict[str, int]
    group_rows: dict[str, int]
    scores: np.ndarray


def letter_groups(word: str, size: int) -> list[str]:
    """All letter groups of one size; groups of two and more also see the word's edges."""
    padded = f"^{word}$" if size > 1 else word
    return [padded[i:i + size] for i in range(len(padded) - size + 1)]


def log_shares(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Log of each entry's share per language, one added to every count."""
    table = np.array(list(counts.values())) + 1.0
    return np.log(table / table.sum(axis=0))


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          id_col: str = "doc_id", sample_docs: int = SAMPLE_DOCS,
          max_words: int = MAX_WORDS) -> LanguageModel | None:
    """Learn from about ``sample_docs`` documents per language, chosen by a hash of the id."""
    labelled = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not sizes:
        return None
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col(lang_col) == lang, min(1.0, sample_docs / n)).otherwise(share)
    draw = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 20)) / (1 << 20)
    letters = F.regexp_replace(F.lower(text_col), r"[^\p{L}\s]+", "")
    word = F.explode(F.filter(F.split(letters, r"\s+"), lambda w: w != ""))
    frequent = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    counts = (labelled.where(draw < share).select(F.col(lang_col).alias("lang"), word.alias("word"))
              .groupBy("word", "lang").count().withColumn("place", F.row_number().over(frequent))
              .groupBy("word").agg(F.min("place").alias("place"),
                                   F.map_from_entries(F.collect_list(F.struct("lang", "count")))
                                   .alias("by_lang"))
              .where(F.col("place") <= max_words).orderBy("place", "word").collect())
    if not counts:
        return None
    languages = sorted(sizes)
    by_word = {r.word: np.array([r.by_lang.get(x, 0) for x in languages], float) for r in counts}
    by_size: list[dict] = [defaultdict(lambda: np.zeros(len(languages)))
                           for _ in range(LONGEST)]
    for w, n in by_word.items():
        for size, groups in enumerate(by_size, 1):
            for g in letter_groups(w, size):
                groups[g] += n
    tables = [by_word, *by_size]
    group_rows, at = {}, len(by_word)
    for groups in by_size:
        group_rows.update({g: at + i for i, g in enumerate(groups)})
        at += len(groups)
    return LanguageModel(languages, {w: i for i, w in enumerate(by_word)}, group_rows,
                         np.concatenate([log_shares(t) for t in tables]))


class Scorer:
    """Scores texts with a model; keeps the scores of words seen lately."""

    def __init__(self, model: LanguageModel):
        self.model = model
        # the last row stands for tokens that have no letter or no known letter group
        self.scores = np.concatenate([model.scores, np.zeros((1, len(model.languages)))])
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.table = np.zeros((1024, len(self.model.languages)))

    def known_parts(self, token: str) -> list[int]:
        """The rows of ``scores`` whose mean is the token's score."""
        word = token if token.isalpha() else "".join(filter(str.isalpha, token))
        if (row := self.model.word_rows.get(word)) is not None:
            return [row]
        known = self.model.group_rows
        for size in range(min(LONGEST, len(word) + 2), 0, -1):
            if found := [known[g] for g in letter_groups(word, size) if g in known]:
                return found
        return [len(self.scores) - 1]

    def learn(self, tokens: set[str]) -> None:
        """Score the words not seen lately, all of a text at once."""
        parts = [self.known_parts(t) for t in tokens]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        sums = np.add.reduceat(self.scores[list(chain.from_iterable(parts))], np.cumsum(sizes) - sizes)
        start = len(self.rows)
        self.rows.update(zip(tokens, range(start, start + len(tokens))))
        if len(self.rows) > len(self.table):
            more = max(len(self.table), len(tokens))
            self.table = np.concatenate([self.table, np.zeros((more, self.table.shape[1]))])
        self.table[start:len(self.rows)] = sums / sizes[:, None]

    def predict(self, text: str | None) -> tuple[str, float]:
        if text is None or next(filter(str.isalpha, text), None) is None:
            return UNKNOWN, 0.0
        if len(self.rows) > CACHED_WORDS:
            self.clear()
        tokens = text.lower().split()
        if new := set(tokens).difference(self.rows):
            self.learn(new)
        total = self.table[list(map(self.rows.__getitem__, tokens))].sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), read from the text alone."""
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(sent.value)
        for batch in texts:
            found = [scorer.predict(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())], ["lang_pred", "score"])

    return (docs.withColumn("_language", predict(F.col(text_col).cast("string")))
            .withColumns({"lang_pred": F.col("_language.lang_pred"),
                          "score": F.col("_language.score")})
            .drop("_language"))
