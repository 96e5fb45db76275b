"""Compact windows and repeated passages against brute force on made-up texts."""

import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from ludoscope.llm import passages
from ludoscope.llm.passages import _names, common_passages, compact_windows, repeated_passages

RNG = random.Random(23)
WORDS = ["".join(RNG.choice("abcdefgh") for _ in range(5)) for _ in range(2000)]
LINES = [" ".join(RNG.choices(WORDS, k=RNG.randint(8, 25))) for _ in range(60)]


def test_compact_windows_name_every_stretch():
    rng = np.random.default_rng(1)
    texts = [rng.integers(1, 30, n) for n in (60, 3, 0, 25, 10)]
    hashes = np.concatenate([[0], *[np.append(t, 0) for t in texts]]).astype(np.uint64)
    for width in (1, 5, 10):
        named = {start: least for least, first, last in zip(*compact_windows(hashes, width))
                 for start in range(first, last + 1)}
        assert named == {s: s + np.argmin(hashes[s:s + width]) for s in range(len(hashes) - width + 1)
                         if hashes[s:s + width].all()}


def test_texts_are_shuffled_once_for_both_comparisons(spark, monkeypatch):
    texts, real = [], passages._compared
    monkeypatch.setattr(passages, "_compared", lambda docs, *rest: (texts.append(docs), real(docs, *rest))[1])
    repeated_passages(spark.createDataFrame([(1, LINES[0]), (2, LINES[1])], "doc_id long, text string"))
    first, second = (set(t.inputFiles()) for t in texts)
    assert first and first == second


def test_no_repeated_stretch_is_missed(spark):
    # Texts of common lines, copies, and a text that repeats one word.
    texts = ["\n".join(RNG.choices(LINES, k=RNG.randint(1, 12))) for _ in range(300)]
    texts += [texts[0], texts[1] + " " + texts[2], "same " * 200, "same " * 300, None, "", "Ü " * 60]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, texts[0], 0), (3, texts[3], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, votes int")
    found = {}
    for r in repeated_passages(docs.repartition(7)).collect():
        found.setdefault(r["doc_id"], set()).update(range(r["start_word"], r["start_word"] + r["n_words"]))
        assert r["source_id"] < r["doc_id"] and r["n_words"] >= 50
    seen: dict[tuple, int] = {}
    for i, text in enumerate(texts):
        words = re.findall(r"\w+", (text or "").lower())
        for start in range(len(words) - 49):
            if seen.setdefault(tuple(words[start:start + 50]), i) != i:
                assert set(range(start, start + 50)) <= found.get(i, set()), (i, start)


def test_a_text_with_most_of_a_passage_does_not_hide_one_with_all_of_it(spark):
    # Made-up passages of 50 words: the first text lacks 4 of them, at the start or at the end.
    rows, whole = [], {}
    for n in range(0, 400, 4):
        passage, cut = RNG.choices(WORDS, k=50), RNG.choice([slice(4, 50), slice(0, 46), slice(2, 48)])
        for k, part in enumerate((passage[cut], passage, passage)):
            rows.append((n + k, " ".join(RNG.choices(WORDS, k=60) + part + RNG.choices(WORDS, k=60))))
        whole[n + 2] = (n + 1, 60, 50, 60)
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    assert len(found) == len(whole)
    for r in found:
        source, start, words, there = whole[r["doc_id"]]
        assert r["source_id"] == source and r["start_word"] <= start and r["source_start_word"] <= there
        assert r["start_word"] + r["n_words"] >= start + words


def test_edited_passages_are_mostly_found(spark):
    rows, passages = [], []
    for n in range(200):
        words = RNG.choices(WORDS, k=80)
        other = list(words)
        other[RNG.randrange(5, 40)] = "changed"      # the shingles' similarity stays above 0.8
        del other[RNG.randrange(50, 75)]
        for k, passage in ((n, words), (1000 + n, other)):
            rows.append((k, " ".join(RNG.choices(WORDS, k=40) + passage + RNG.choices(WORDS, k=40))))
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where(
        F.col("source_id") == F.col("doc_id") - 1000).select("doc_id").distinct().count()
    assert got >= 180


def test_long_texts_are_aligned_fast():
    rng = np.random.default_rng(2)
    lines = [rng.integers(0, 2**63, 12).astype(np.uint64) for _ in range(1400)]
    passage = rng.integers(0, 2**63, 110).astype(np.uint64)
    a = np.concatenate([*[lines[i] for i in rng.permutation(1400)], passage])
    b = np.concatenate([passage[:60], *lines, passage[40:], *lines[:3], passage])  # parts stand earlier
    names, row, place = _names(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), 46)
    first: dict[int, int] = {}
    for name, at in zip(names[row == 1].tolist(), place[row == 1].tolist()):
        first.setdefault(name, at)
    spots = {(first[n] - at, at // 2048) for n, at in zip(names[row == 0].tolist(), place[row == 0].tolist())
             if n in first}
    began = time.monotonic()
    found = common_passages(a, b, sorted(spots), 46, 0.8)
    assert time.monotonic() - began < 1
    assert (len(a) - 110, len(a) - 1, len(b) - 110) in found
