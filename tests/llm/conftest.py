"""Small documents with the odd cases every operator must take."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

DOCS = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                   StructField("lang", StringType()), StructField("source", StringType())])


def sentence(rng: random.Random, n: int, letters: str = "abcde") -> str:
    """Made-up words of a few letters."""
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    rng = random.Random(7)
    return [None, "", " \n\t ", "one", "Two words", "a b a b a b a", "same same same same same",
            "line one\nline one\n\n \nline two\nLine One", "É École NAÏVE 　 ñandú 日本語",
            "tabs\tand\x0bfeeds\x0c<b>$5 & 7%</b> #tag | x*", "x" * 5000,
            sentence(rng, 3000), sentence(rng, 200) + "\n" + sentence(rng, 60, "xyz"),
            "combining é and \x85 next line", "😀 emoji 😀 emoji 😀 emoji"]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Each odd text once, the first few rows twice, a null id, and null other columns."""
    rows = [(i, t, None if i % 3 else "en", None) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows + rows[:4] + [(None, "no id at all", None, None)], DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
