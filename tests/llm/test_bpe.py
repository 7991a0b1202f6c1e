"""BPE against the tokenizers library on odd, long and unsplit texts."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm import bpe


@pytest.fixture(scope="module")
def path():
    return bpe.tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.mark.parametrize("alphabet", ["ab", "thinera", "éñ日本語abc", "0123ab.,!'s", "a <|endoftext|>",
                                      "áé\x1c\x85　q", "ΑΣσ.İıſß e\u0301'", "Ab's, \n¹½Ⅷ"])
def test_unsplit_runs_match_the_library(path, library, alphabet):
    encoder = bpe.WordEncoder(open(path, encoding="utf-8").read(), leaf=8)
    rng = random.Random(5)
    for n in (1, 7, 9, 40, 700):
        for _ in range(20):
            text = "".join(rng.choices(alphabet, k=n))
            assert next(encoder.encode([text])).tolist() == library.encode(
                text, add_special_tokens=False).ids, text


def test_documents_match_the_library(odd_docs, no_docs, path, library):
    clash = odd_docs.withColumn("ids", F.lit("x"))
    rows = bpe.encode_texts(clash, path).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert list(r.ids) == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_texts(no_docs, path).count() == 0


def test_tokenizer_folder_can_be_named():
    assert bpe.tokenizer_file("x.json", "/models") == os.path.join("/models", "x.json")
