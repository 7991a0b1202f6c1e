"""BPE encoding and decoding of whole texts, with tree concatenation for unsplit runs.

White space always separates tokens, so a text's ids are its words' ids in a row and a
word met before is looked up. A long run without white space (a script that has none, a
blob) is cut in halves down to short leaves; the leaves are encoded side by side, and each
join is repaired by encoding a window around it, growing until the window shares a token
with either side. BPE tokens are right exactly when each neighbouring pair is, so sides
that agree with the window on one token each can be spliced there.

The tokenizer comes as the text of its JSON file, so executors need no file of it.

Defined cases: a null text is empty (no ids); repeated rows are encoded one by one; an
input column named like an output column is replaced.
"""

from __future__ import annotations

import json
import os
import re
import string
import struct
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

LEAF = 512
CACHED_WORDS = 250_000
TEXTS_AT_ONCE = 64
WORDS_IN_LINE = 1000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file's text (a few megabytes) for every task."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class Part:
    """Tokens of one stretch of an unsplit run: ``(id, start, end)`` in byte symbols."""

    def __init__(self, tokens: list[tuple[int, int, int]]):
        self.tokens = tokens
        self.start, self.end = tokens[0][1], tokens[-1][2]


def joined(run: str, left: Part, right: Part, encode) -> Part:
    """The tokens of two adjoining parts' whole stretch.

    ``encode(start, end)`` encodes ``run[start:end]``. The window takes 4, 8, 16 ... tokens
    from either side until it shares a token with each, or covers the side.
    """
    take = 4
    while True:
        l_tail, r_head = left.tokens[-take:], right.tokens[:take]
        window = encode(l_tail[0][1], r_head[-1][2])
        l_whole, r_whole = take >= len(left.tokens), take >= len(right.tokens)
        seen = {t: i for i, t in enumerate(window)}
        l_at = next((i for i, t in enumerate(l_tail) if t in seen), None)
        r_at = next((i for i in reversed(range(len(r_head))) if r_head[i] in seen), None)
        if (l_whole or l_at is not None) and (r_whole or r_at is not None):
            before, after, first, last = [], [], 0, len(window)
            if not l_whole:
                before = left.tokens[:len(left.tokens) - len(l_tail) + l_at]
                first = seen[l_tail[l_at]]
            if not r_whole:
                after = right.tokens[r_at + 1:]
                last = seen[r_head[r_at]] + 1
            return Part(before + window[first:last] + after)
        take *= 2


def folds_to_letters(word: str) -> bool:
    """Whether a word is composed letters that stay single letters in lower case.

    A capital sigma folds by its place in the word in Python, but not in the library.
    """
    return word.isalpha() and (word.isascii() or (
        is_normalized("NFC", word) and "\u03a3" not in word and word.lower().isalpha()))


class WordEncoder:
    """Encodes texts word by word with a tokenizer whose tokens never cross white space."""

    def __init__(self, tokenizer_json: str, leaf: int = LEAF):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.suffix = self.tokenizer.model.end_of_word_suffix or ""
        self.letters = self.for_letters(tokenizer_json) if self.suffix else None
        vocabulary = sorted(self.tokenizer.get_vocab().items(), key=lambda item: item[1])
        self.closing = np.zeros(vocabulary[-1][1] + 1, dtype=bool)  # ids that end a word
        self.closing[[i for t, i in vocabulary if t.endswith(self.suffix)]] = True
        self.leaf = leaf
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.ids: dict[str, bytes] = {}  # per word: its ids as little-endian 32-bit integers

    @staticmethod
    def for_letters(tokenizer_json: str) -> Tokenizer | None:
        """A quicker tokenizer for composed words of lower-case letters, or None.

        Composing characters, folding case and splitting letters from the rest leave such
        words as they are; where the file has no other steps, only a split at white space
        and the byte step remain.
        """
        config = json.loads(tokenizer_json)
        steps = (config.get("normalizer") or {}).get("normalizers", [])
        split = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if ([s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"]
                or steps[1]["pattern"] != {"Regex": "\\s+"}
                or [s["type"] for s in split] != ["Split", "ByteLevel"]
                or "|[\\p{L}]+|" not in split[0]["pattern"].get("Regex", "")):
            return None
        config["normalizer"] = None
        config["pre_tokenizer"] = {"type": "Sequence",
                                   "pretokenizers": [{"type": "WhitespaceSplit"}, split[1]]}
        return Tokenizer.from_str(json.dumps(config | {"truncation": None, "padding": None}))

    def encode_run(self, run: str) -> list[int]:
        """Ids of one pre-token (a run in byte symbols) by tree concatenation."""
        model, tail = self.tokenizer.model, self.suffix

        def encode(start: int, end: int) -> list[tuple[int, int, int]]:
            out, at = [], start
            for t in model.tokenize(run[start:end]):
                size = len(t.value) - (len(tail) if tail and t.value.endswith(tail) else 0)
                out.append((t.id, at, at + size))
                at += size
            return out

        parts = [Part(encode(i, min(i + self.leaf, len(run))))
                 for i in range(0, len(run), self.leaf)]
        while len(parts) > 1:
            pairs = zip(parts[::2], parts[1::2])
            odd = parts[-1:] if len(parts) % 2 else []
            parts = [joined(run, a, b, encode) for a, b in pairs] + odd
        return [t[0] for t in parts[0].tokens]

    def encode_long(self, word: str) -> list[int]:
        """Ids of a long word: special strings apart, then run by run."""
        ids: list[int] = []
        for piece in (self.special.split(word) if self.special else [word]):
            if not piece:
                continue
            if self.special and self.special.fullmatch(piece):
                ids.append(self.tokenizer.token_to_id(piece))
                continue
            if self.tokenizer.normalizer:
                piece = self.tokenizer.normalizer.normalize_str(piece)
            for run, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(piece):
                ids += self.encode_run(run)
        return ids

    def add(self, words: list[str]) -> None:
        if words:
            encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
            self.ids.update(zip(words, (struct.pack(f"<{len(e.ids)}I", *e.ids) for e in encoded)))

    def add_letters(self, words: list[str]) -> None:
        """Encode words of lower-case letters as lines of text: each has one closing token."""
        for at in range(0, len(words), WORDS_IN_LINE):
            line = words[at:at + WORDS_IN_LINE]
            encoded, = self.letters.encode_batch_fast([" ".join(line)], add_special_tokens=False)
            ids = np.array(encoded.ids, dtype="<u4")
            ends = (4 * np.flatnonzero(self.closing[ids]) + 4).tolist()
            data = ids.tobytes()
            self.ids.update((w, data[i:j]) for w, i, j in zip(line, [0] + ends[:-1], ends,
                                                              strict=True))

    def learn(self, texts: list[list[str]]) -> None:
        """Encode the words not seen lately.

        Where letters are split from the rest, a word in lower case and the punctuation
        after it are encoded apart, so that all forms of a word share its ids.
        """
        if len(self.ids) > CACHED_WORDS:
            self.ids.clear()
        new = set().union(*texts).difference(self.ids)
        forms, other = [], []
        for w in new:
            if len(w) > self.leaf:
                self.ids[w] = np.array(self.encode_long(w), dtype="<u4").tobytes()
            elif self.letters and folds_to_letters(word := w.rstrip(string.punctuation)):
                forms.append((w, word.lower(), w[len(word):]))
            else:
                other.append(w)
        self.add(list({end for _, _, end in forms}.difference(self.ids, other)) + other)
        self.add_letters(list({word for _, word, _ in forms}.difference(self.ids)))
        self.ids.update((w, self.ids[word] + self.ids[end]) for w, word, end in forms)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text, in order; takes a few texts at a time to bound memory."""
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            split = [t.replace("\n", " ").split(" ") if t else []
                     for t in texts[at:at + TEXTS_AT_ONCE]]
            self.learn(split)
            for words in split:
                yield np.frombuffer(b"".join(map(self.ids.__getitem__, words)), dtype="<u4")


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that they share the words it knows."""
    return WordEncoder(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add ``ids`` (array of int) and ``decoded``, the ids decoded again, to every row."""
    shared = share_tokenizer(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("ids array<int>, decoded string")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared_encoder(shared.value)
        for batch in texts:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                ids = [x.view(np.int32) for x in encoder.encode(batch.slice(at, TEXTS_AT_ONCE).to_pylist())]
                decoded = encoder.tokenizer.decode_batch([x.tolist() for x in ids],
                                                         skip_special_tokens=False)
                yield pa.StructArray.from_arrays(
                    [pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())],
                    ["ids", "decoded"])

    return (docs.withColumn("_bpe", encode(F.col(text_col).cast("string")))
            .withColumns({"ids": F.col("_bpe.ids"), "decoded": F.col("_bpe.decoded")})
            .drop("_bpe"))
