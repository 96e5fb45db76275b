"""Near duplicates, shared passages and benchmark leaks against brute force."""

import random
import re

import pytest

from ludoscope.llm.decontamination import leaks, without_leaks
from ludoscope.llm.near_duplicates import near_duplicates, without_near_duplicates
from ludoscope.llm.passages import repeated_passages

RNG = random.Random(11)
VOCABULARY = ["".join(RNG.choice("abcdefgh") for _ in range(5)) for _ in range(3000)]


def prose(words: int) -> str:
    return " ".join(RNG.choice(VOCABULARY) for _ in range(words))


def edited(text: str, changes: int) -> str:
    words = text.split()
    for _ in range(changes):
        words[RNG.randrange(len(words))] = RNG.choice(VOCABULARY)
    return " ".join(words)


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"\w+", (text or "").lower())
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.fixture(scope="module")
def texts():
    base = [prose(150) for _ in range(12)]
    near = [edited(b, RNG.randint(1, 7)) for b in base for _ in range(4)]
    # One large group of near copies, more than a block of candidates holds.
    many = prose(60)
    near += [edited(many, 1) for _ in range(330)]
    return base + near + [base[0], base[0].upper() + " !", "", None, "three short words", "...",
                          "three short words"]


def test_links_and_classes_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0)],
                                 "doc_id long, text string, node int")
    sets = [shingles(t) for t in texts]
    links, root = [0] * len(texts), list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 5 * both >= 4 * (len(sets[a]) + len(sets[b]) - both):
                links[a], links[b] = links[a] + 1, links[b] + 1
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (root[i], links[i]) for i in range(len(texts))} | {None: (None, 0)}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(root)) + 1


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(none).count() == 0
    assert repeated_passages(none).count() == 0
    assert leaks(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_shared_passages_are_located(spark):
    passage = prose(60)
    changed = passage.split()
    changed[30] = "changed"
    rows = [(1, f"{prose(40)} {passage} {prose(30)}"), (2, f"{prose(5)} {passage.upper()}. {prose(90)}"),
            (3, f"{prose(70)} {' '.join(changed)}"), (4, prose(300)), (5, None), (6, ""),
            (7, f"{' '.join(passage.split()[:40])} {prose(50)}"), (None, passage)]
    got = {r["doc_id"]: r for r in
           repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(got) == {2, 3}
    assert (got[2]["start_word"], got[2]["n_words"], got[2]["source_id"], got[2]["source_start_word"]) \
        == (5, 60, 1, 40)
    assert (got[3]["start_word"], got[3]["n_words"], got[3]["source_id"]) == (70, 60, 1)


def test_passages_of_lines_that_also_stand_alone(spark):
    # Each line of a passage stands alone in earlier documents; two later ones share it whole.
    rows, expected = [], set()
    for n in range(40):
        lines = [prose(20) for _ in range(3)]
        rows += [(1000 * k + n, f"{prose(40)} {lines[k % 3]} {prose(40)}") for k in range(30)]
        rows += [(100_000 + n, f"{prose(30)} {' '.join(lines)} {prose(30)}"),
                 (200_000 + n, f"{prose(50)} {' '.join(lines)} {prose(10)}")]
        expected.add((200_000 + n, 50, 60, 100_000 + n, 30))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in repeated_passages(docs).collect()} == expected


def test_leaks_are_found_and_clean_documents_kept(spark):
    items = [(i, prose(n)) for i, n in enumerate([15, 30, 60])] + [(8, None), (9, "too short")]
    rows = [(10, f"{prose(50)} {items[0][1]} {prose(20)}"), (11, items[1][1].upper()),
            (12, f"{prose(9)} {edited(items[2][1], 1)} {prose(9)}"), (13, prose(200)), (14, None),
            (15, "too short"), (16, " ".join(items[2][1].split()[:30]) + prose(40)), (None, items[0][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int")
    bench = spark.createDataFrame(items + items[:1], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r for r in leaks(docs, bench).collect()}
    assert set(got) == {(10, 0), (11, 1), (12, 2)}
    assert got[10, 0]["start_word"] == 50 and got[10, 0]["similarity"] == 1.0
    assert {r["doc_id"] for r in without_leaks(docs, bench).collect()} == {13, 14, 15, 16}
