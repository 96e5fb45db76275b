"""Tokens and packing against the tokenizer library and plain bounds."""

import os
import random

import numpy as np
import pytest

from ludoscope.llm.packing import ByteTokenizer, best_fit, fewest_bins, pack, sequences, token_pieces
from ludoscope.llm.token_counts import CountingTransducer, chunk_map, compose, count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")
# Made up to meet every kind of spacing, script and control string.
PARTS = [" ", "  ", "\n", " \n", "\t", "a", "the ", " The", "é", "ß", "中文", "\U0001d11e", "'s", "12",
         ". ", "<|endoftext|>", "<s>", "▁", "\x85", "　", "x" * 30]


def odd_texts(count: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))) for _ in range(count)]


def rows_of(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "null id", "x"), (0, texts[0], "x"),
                                                         (-1, None, "x")]
    # Columns named like the operators' own must not disturb them.
    return spark.createDataFrame(rows, "doc_id long, text string, piece string")


def test_long_white_space_is_tokenized_as_by_the_library():
    import pyarrow as pa
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    texts = [" " * 1_000_000, "\n" * 2_000_000, f"a b{' ' * 1_200_000}c  d", f"x{chr(10) * 1_200_000}y z", "a b", "",
             f"{' ' * 150_000}a{chr(9) * 150_000}\u3000b"]
    for text, ids in zip(texts, ByteTokenizer(RANKS).encode_many(pa.array(texts))):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_hold_the_library_tokens_and_fill_sequences(spark):
    from tokenizers import Tokenizer
    texts = odd_texts(300) + ["word " * 500]
    docs = rows_of(spark, texts)
    packed = pack(token_pieces(docs, RANKS, 64), 64, pieces_per_task=100)
    rows = packed.collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    by_doc: dict = {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
    for i, text in enumerate(texts[1:], 1):
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(bytes(r["token_ids"]) for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert [r["start"] for r in pieces] == np.cumsum([0] + [r["length"] for r in pieces])[:-1].tolist()
        assert all(r["length"] == 64 for r in pieces[1:])
    assert len(by_doc[0]) == 2 and len(by_doc[None]) == 1 and by_doc[-1][0]["length"] == 1
    places: dict = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    whole = fewest_bins(np.array([r["length"] for r in rows]), 64)
    assert whole <= len(places) <= whole + 1
    joined = sequences(packed).collect()
    assert sum(len(r["token_ids"]) for r in joined) == 4 * sum(r["length"] for r in rows)


def test_bound_certifies_items_over_half(spark):
    lengths = np.array([33] * 10)
    assert fewest_bins(lengths, 64) == 10 == len(best_fit(lengths, 64)[2])


def test_packing_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(none, RANKS)).count() == 0


@pytest.mark.parametrize("chunk", [7, 500_000])
def test_token_counts_equal_the_library(spark, chunk):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = odd_texts(400)
    got = count_tokens(rows_of(spark, texts), PIECES, chunk_chars=chunk).collect()
    assert len(got) == len(texts) + 3
    expected = {i: (len(t.encode()), len(model.encode(t))) for i, t in enumerate(texts)}
    expected |= {None: (7, len(model.encode("null id"))), -1: (0, 0)}
    assert all((r["n_bytes"], r["n_tokens"]) == expected[r["doc_id"]] for r in got)


def test_chunk_maps_compose_in_any_grouping():
    count = CountingTransducer(PIECES)
    text = "one  two\nthree four"
    maps = [chunk_map(count, text[i:i + 3], i == 0, i + 3 >= len(text)) for i in range(0, len(text), 3)]
    left = maps[0]
    for m in maps[1:]:
        left = compose(count, left, m)
    right = maps[-1]
    for m in reversed(maps[:-1]):
        right = compose(count, m, right)
    assert left == right == ("", count.count(text), "")
