"""Chat formatting: whole conversations as token ids with a mask over what to learn.

A conversation is rendered once, turn after turn, each as

    <|endoftext|>role<|endoftext|>text

with one more mark at the end. The mark is a special token of the tokenizer, so a token
never straddles the edge of a text. A mark inside a role or a text gets a backslash before
its last character (and one more if it has some already), which reading back removes.

The rendered conversation is encoded once with the offsets of its tokens. Turn spans and
token spans are both sorted, so the tokens of an assistant's turn are found by binary
search; they are the ones under the loss mask.

Defined cases: null roles and texts are empty; turns come in order of their number, nulls
first, equal numbers by role and text; repeated rows are repeated turns; rows with a null
conversation id form one conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .bpe import share_tokenizer

MARK = "<|endoftext|>"
LEARNED_ROLE = "assistant"


def escape(text: str, mark: str = MARK) -> str:
    return re.sub(re.escape(mark[:-1]) + r"(\\*)" + re.escape(mark[-1]),
                  lambda m: mark[:-1] + "\\" + m[1] + mark[-1], text)


def unescape(text: str, mark: str = MARK) -> str:
    return re.sub(re.escape(mark[:-1]) + r"\\(\\*)" + re.escape(mark[-1]),
                  lambda m: mark[:-1] + m[1] + mark[-1], text)


def render(turns: list[tuple[str, str]], learned_role: str = LEARNED_ROLE,
           mark: str = MARK) -> tuple[str, np.ndarray]:
    """The conversation's text and the (start, end) spans of the texts to learn."""
    pieces, spans, at = [], [], 0
    for role, text in turns:
        head, body = mark + escape(role, mark) + mark, escape(text, mark)
        if role == learned_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        pieces += [head, body]
        at += len(head) + len(body)
    return "".join([*pieces, mark]), np.array(spans, dtype=np.int64).reshape(-1, 2)


def parse(formatted: str, mark: str = MARK) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    fields = [unescape(x, mark) for x in formatted.split(mark)[1:-1]]
    return list(zip(fields[::2], fields[1::2]))


def mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie in a span; both are sorted."""
    first = np.searchsorted(offsets[:, 0], spans[:, 0], side="left")
    last = np.searchsorted(offsets[:, 0], spans[:, 1], side="left")
    change = np.zeros(len(offsets) + 1, dtype=np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last, -1)
    return np.cumsum(change[:-1]) > 0


def format_conversations(turns: DataFrame, tokenizer_path: str, mark: str = MARK,
                         learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text, token ``ids`` and ``loss`` (a flag each)."""
    shared = share_tokenizer(turns.sparkSession, tokenizer_path)
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", text("role").alias("role"), text("text").alias("text")))).alias("turns"))

    @F.pandas_udf("formatted string, ids array<int>, loss array<boolean>")
    def encode(roles: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        tokenizer = Tokenizer.from_str(shared.value)
        for batch_roles, batch_texts in roles:
            out = []
            for role, body in zip(batch_roles, batch_texts):
                formatted, spans = render(list(zip(role, body)), learned_role, mark)
                e = tokenizer.encode(formatted, add_special_tokens=False)
                out.append((formatted, e.ids, mask(np.array(e.offsets), spans)))
            yield pd.DataFrame(out, columns=["formatted", "ids", "loss"])

    return (whole.select("conv_id", encode("turns.role", "turns.text").alias("out"))
            .select("conv_id", "out.*"))


def read_back(formatted: DataFrame, tokenizer_path: str, mark: str = MARK) -> DataFrame:
    """Turns and learned text recovered from formatted conversations.

    Adds ``turns`` from the formatted text and ``learned``, what the tokens under the loss
    mask decode to. A byte-level tokenizer gives every character back.
    """
    shared = share_tokenizer(formatted.sparkSession, tokenizer_path)

    @F.pandas_udf("turns array<struct<role string, text string>>, learned string")
    def read(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        tokenizer = Tokenizer.from_str(shared.value)
        for texts, ids, loss in parts:
            yield pd.DataFrame({
                "turns": [[{"role": r, "text": t} for r, t in parse(x, mark)] for x in texts],
                "learned": [learned_text(tokenizer, np.asarray(i), np.asarray(m, dtype=bool), mark)
                            for i, m in zip(ids, loss)]})

    return (formatted.withColumn("_read", read("formatted", "ids", "loss"))
            .select("*", "_read.*").drop("_read"))


def learned_text(tokenizer: Tokenizer, ids: np.ndarray, loss: np.ndarray, mark: str = MARK) -> str:
    """The unescaped text of each run of masked tokens, in order, with nothing between."""
    cuts = np.flatnonzero(np.diff(loss.astype(np.int8))) + 1
    runs = [r for r, m in zip(np.split(ids, cuts), np.split(loss, cuts)) if len(m) and m[0]]
    return "".join(unescape(tokenizer.decode(r.tolist(), skip_special_tokens=False), mark)
                   for r in runs)
