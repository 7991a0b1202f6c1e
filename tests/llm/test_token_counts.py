"""Token counts against the tokenizers library."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm import token_counts as tc
from farebox.llm.bpe import tokenizer_file


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.mark.parametrize("alphabet", ["ab", "thinera ", "   \n\ta", "éñ日本語 abc", "01 ab.,!'s",
                                      "a <|endoftext|>", "áë \x1c\x85q\xa0"])
def test_any_text_in_small_chunks(path, library, alphabet):
    counter = tc.TokenCounter(open(path, encoding="utf-8").read(), chunk_chars=7)
    rng = random.Random(9)
    for n in (1, 6, 7, 8, 60, 500):
        for _ in range(15):
            text = "".join(rng.choices(alphabet, k=n))
            text = text[:n // 2] + "<|endoftext|>" * (rng.random() < 0.3) + text[n // 2:]
            assert counter.count(text) == len(library.encode(text, add_special_tokens=False)), text


def test_documents(odd_docs, no_docs, path, library):
    rows = tc.count_tokens(odd_docs.withColumn("n_tokens", F.lit("x")), path).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert r.n_bytes == len((r.text or "").encode())
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False))
    assert tc.count_tokens(no_docs, path).count() == 0
