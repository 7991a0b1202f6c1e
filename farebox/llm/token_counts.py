"""Token counts by a finite-state form of a byte-level BPE tokenizer.

The tokenizer is compiled, as texts need it, into a deterministic transducer: reading one
more byte moves to another state and adds the transition's number of tokens (which may be
negative, when the byte lets earlier tokens merge). A state holds what the rest of a word
can still depend on: every end of the text so far that a longer token may yet swallow,
with the token before it. Words are counted by running the transducer; words met before
are looked up.

A long text is cut into chunks that are counted on their own. White space after other
characters always starts anew, so a chunk's effect on the automaton is the text before its
first such place, a count, and the text after its last: chunk maps of this form compose
associatively, and a text's chunks are combined pairwise as a tree.

Defined cases: a null text has no bytes and no tokens; special strings inside a text count
as one token, as the library counts them by default; repeated rows are counted one by one;
an input column named like an output column is replaced.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .bpe import share_tokenizer

CHUNK_CHARS = 1 << 16
CACHED_WORDS = 300_000
CACHED_STATES = 200_000
#: How byte-level BPE tokenizers of this family split a text into words.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")
#: Characters that the split takes for white space.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WORDS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Transducer:
    """Counts the tokens of one word, byte by byte; transitions are made when first used."""

    def __init__(self, tokenizer: Tokenizer):
        self.model = tokenizer.model
        model = json.loads(tokenizer.to_str())["model"]
        self.tokens = frozenset(model["vocab"])
        self.starts = frozenset(t[:i] for t in self.tokens for i in range(len(t)))
        self.symbols = byte_symbols()
        self.follows: dict[tuple[str, str], bool] = {}
        self.reset()

    def reset(self) -> None:
        # An open end: (text since a token's end, that token, its count less the current one).
        self.states = [(("", "", 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves: list[dict[int, tuple[int, int]]] = [{}]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether the tokenizer leaves these two tokens as they are, side by side."""
        key = left, right
        if key not in self.follows:
            got = [t.value for t in self.model.tokenize(left + right)]
            self.follows[key] = got == ([left, right] if left else [right])
        return self.follows[key]

    def compile(self, state: int, byte: int) -> tuple[int, int]:
        """Make the transition of a state on a byte: tokens added and the next state."""
        symbol = self.symbols[byte]
        ends = [(text + symbol, token, n) for text, token, n in self.states[state]]
        last, added = next((text, n + 1) for text, token, n in ends
                           if text in self.tokens and self.may_follow(token, text))
        after = tuple((text, token, n - added) for text, token, n in ends
                      if text in self.starts) + (("", last, 0),)
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
            self.moves.append({})
        move = self.moves[state][byte] = added, self.numbers[after]
        return move

    def count(self, word: str) -> int:
        if len(self.states) > CACHED_STATES:
            self.reset()
        state = total = 0
        for byte in word.encode():
            added, state = self.moves[state].get(byte) or self.compile(state, byte)
            total += added
        return total


class ChunkMap(NamedTuple):
    """A chunk's effect: open text, tokens, open text. ``n`` is None if all of it is open."""

    head: str
    n: int | None
    tail: str


class TokenCounter(dict):
    """Counts the tokens of texts; as a dictionary, the counts of words met lately."""

    def __init__(self, tokenizer_json: str, chunk_chars: int = CHUNK_CHARS):
        super().__init__()
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.transducer = Transducer(tokenizer)
        special = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special)) if special else None
        self.chunk_chars = chunk_chars

    def __missing__(self, word: str) -> int:
        plain = self.special.split(word) if self.special else [word]
        n = len(plain) - 1 + sum(self.transducer.count(w) for p in plain for w in SPLIT.findall(p))
        self[word] = n
        return n

    def map_of(self, text: str) -> ChunkMap:
        words = WORDS.findall(text)
        if len(words) < 2:
            return ChunkMap(text, None, "")
        return ChunkMap(words[0], sum(map(self.__getitem__, words[1:-1])), words[-1])

    def then(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two adjoining chunks."""
        middle = WORDS.findall((a.head if a.n is None else a.tail) + b.head)
        if a.n is None and b.n is None:
            return ChunkMap(middle[0], 0, middle[1]) if len(middle) > 1 else ChunkMap(
                "".join(middle), None, "")
        if a.n is None:
            return ChunkMap(middle[0], b.n + sum(map(self.__getitem__, middle[1:])), b.tail)
        if b.n is None:
            return ChunkMap(a.head, a.n + sum(map(self.__getitem__, middle[:-1])), middle[-1])
        return ChunkMap(a.head, a.n + b.n + sum(map(self.__getitem__, middle)), b.tail)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(self) > CACHED_WORDS:
            self.clear()
        maps = [self.map_of(text[i:i + self.chunk_chars])
                for i in range(0, len(text), self.chunk_chars)]
        while len(maps) > 1:
            odd = maps[-1:] if len(maps) % 2 else []
            maps = [self.then(a, b) for a, b in zip(maps[::2], maps[1::2])] + odd
        head, n, tail = maps[0]
        return self[head] if n is None else self[head] + n + self[tail]


@lru_cache(maxsize=1)
def shared_counter(tokenizer_json: str) -> TokenCounter:
    """One counter for all tasks of a worker process, so that they share what it compiled."""
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, the library's count without added tokens."""
    shared = share_tokenizer(docs.sparkSession, tokenizer_path)

    @F.pandas_udf("bigint")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = shared_counter(shared.value)
        for batch in texts:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    text = F.col(text_col).cast("string")
    return docs.withColumns({"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint"),
                             "n_tokens": count(text)})
