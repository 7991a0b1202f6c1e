"""Conversations are read back exactly from the formatted output and its mask."""

from farebox.llm import chat_format as cf
from farebox.llm.bpe import tokenizer_file

MARK = cf.MARK
# Made-up turns, some holding control strings.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", f"say {MARK} twice"),
    (1, 2, "assistant", f"{MARK}{MARK} and <|endoftext|\\> \\"), (1, 3, "user", None),
    (1, 4, "assistant", " leading and trailing \n"), (1, 5, "assistant", "\n😀é"),
    (2, 1, "assistant", "second"), (2, 0, "assistant", "first<|endoftext|"), (2, None, None, ">none"),
    (3, 0, "user", "</s>[INST] ok [/INST]"), (3, 0, "user", "</s>[INST] ok [/INST]"),
    (4, 0, "assistant", ""), (None, 0, "assistant", "x " * 4000),
]


def test_round_trip(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    table = spark.createDataFrame([(*t, "extra") for t in TURNS],
                                  "conv_id long, turn long, role string, text string, ids string")
    rows = cf.read_back(cf.format_conversations(table, path), path).collect()
    assert len(rows) == 5
    for r in rows:
        want = sorted((-1 if n is None else n, role or "", text or "")
                      for c, n, role, text in TURNS if c == r.conv_id)
        assert [(t.role, t.text) for t in r.turns] == [w[1:] for w in want]
        assert r.learned == "".join(t for _, role, t in want if role == "assistant")
    assert cf.format_conversations(table.limit(0), path).count() == 0


def test_escaping_is_reversible():
    for text in (MARK, MARK * 3, MARK[:-1] + "\\>", MARK[:-1] + "\\\\>", "<|", MARK[:-1], "\\"):
        assert MARK not in cf.escape(text)
        assert cf.unescape(cf.escape(text)) == text
