"""Chats compared with plain Python on made-up turns, odd and very long ones too."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from ludoscope.llm.chat import chat_digests, format_chats, read_chats
from ludoscope.llm.positions import blocks_of, let, part, starts

TURNS = "conv_id bigint, turn int, role string, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def by_hand(rows):
    chats = {}
    for conv, turn, role, text in rows:
        chats.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv, turns in chats.items():
        turns.sort()
        learned = "".join(t[3] for t in turns if t[2] == "assistant")
        out[conv] = (len(turns), sha("".join(f"{t[2]}\n{t[3]}\n" for t in turns)), len(learned), sha(learned))
    return out


def digests(spark, rows):
    return {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"])
            for r in chat_digests(spark.createDataFrame(rows, TURNS)).collect()}


def test_digests_equal_plain_python(spark):
    rng = random.Random(3)
    bits = ["<|im_end|>", "<|im_start|>", "<\\|", "\n", " ok ", "é", "😀", "", "<|n|>", "x" * 900]
    rows = [(conv, turn, rng.choice(["user", "assistant", "system", "", None, "a\nb"]),
             rng.choice([None, "".join(rng.choices(bits, k=rng.randrange(12)))]))
            for conv in [None, *range(40)] for turn in range(rng.randrange(1, 30))]
    assert digests(spark, rows) == by_hand(rows)
    assert digests(spark, []) == {}


def test_conversation_of_many_turns(spark):
    rows = [(1, n, "assistant" if n % 2 else "user", f"turn {n} é") for n in range(60_000)]
    assert digests(spark, rows) == by_hand(rows)


def test_columns_of_the_caller_stay(spark):
    rows = spark.createDataFrame([("a", "b", 1, "old")], "prompt string, response string, _done int, formatted string")
    got = format_chats(rows).select("_done", read_chats(F.col("formatted")).alias("turns"), "loss_spans").first()
    assert got["_done"] == 1 and [tuple(t) for t in got["turns"]] == [("user", "a"), ("assistant", "b")]
    assert len(got["loss_spans"]) == 1


def test_positions(spark):
    lists = [[], [4], [0, 0, 3], list(range(100))]
    df = spark.createDataFrame([(n,) for n in lists] + [(None,)], "n array<int>")
    assert [r[0] for r in df.select(starts(F.col("n"))).collect()] == \
        [[sum(n[:i]) for i in range(len(n))] for n in lists] + [None]
    text = "".join(chr(97 + n % 26) + "é😀\n"[n % 3] for n in range(7000))
    places = [(0, 5), (4095, 2), (4096, 4096), (100, 9000), (13_999, 1), (14_000, 0), (8192, 0)]
    df = spark.createDataFrame([(text, *p) for p in places], "t string, s int, l int")
    got = [r[0] for r in df.select(let(blocks_of(F.col("t")), lambda b: part(b, F.col("s"), F.col("l")))).collect()]
    assert got == [text[s:s + n] for s, n in places]
