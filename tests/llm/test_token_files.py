"""Token files: exact round trips, and a code as short as the limit allows."""

import heapq
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from farebox.llm import token_files as tf
from farebox.llm.bpe import tokenizer_file
from farebox.session import work_dir


def plain_huffman_bits(counts):
    heap = [c for c in counts if c]
    heapq.heapify(heap)
    total = 0
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        total += pair
        heapq.heappush(heap, pair)
    return total


def test_code_is_optimal_and_keeps_the_limit():
    rng = random.Random(4)
    for n in (2, 3, 40, 300):
        counts = np.array([int(rng.paretovariate(0.7)) for _ in range(n)] + [0, 0])
        lengths = tf.code_lengths(counts, 40).astype(int)
        assert (lengths * counts).sum() == plain_huffman_bits(counts)
        short = tf.code_lengths(counts, 9).astype(int)
        assert short.max() <= 9 and (0.5 ** short[short > 0]).sum() <= 1
    fibonacci = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55])
    assert tf.code_lengths(fibonacci, 4).max() == 4


@pytest.mark.parametrize("kinds,n", [(1, 700), (2, 1), (2, 5000), (3000, 20000)])
def test_bits_round_trip(kinds, n):
    ids = np.random.default_rng(1).zipf(1.3, n) % kinds
    lengths = tf.code_lengths(np.bincount(ids, minlength=kinds + 3))
    data, checkpoints = tf.write_bits(ids, tf.code_words(lengths), lengths)
    assert (tf.Decoder(lengths).read(data, checkpoints, n) == ids).all()


def test_documents_in_order(spark, odd_docs, no_docs):
    path, folder = tokenizer_file("word_bpe_49k.json"), work_dir(spark, "token-test")
    library = Tokenizer.from_file(path)
    tf.write_tokens(odd_docs, path, folder)
    rows = sorted(tf.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    want = sorted(((r.doc_id if r.doc_id is not None else -1,
                    library.encode(r.text or "", add_special_tokens=False).ids + [tf.END_ID])
                   for r in odd_docs.collect()), key=lambda x: x[0])
    assert [-1 if r.id is None else r.id for r in rows] == [i for i, _ in want]
    at = 0
    for r, (_, ids) in zip(rows, want):
        assert np.frombuffer(r.tokens, "<u4").tolist() == ids and r.start == at
        at += len(ids)
    empty = work_dir(spark, "token-test")
    tf.write_tokens(no_docs, path, empty)
    assert tf.read_tokens(spark, empty).count() == 0
