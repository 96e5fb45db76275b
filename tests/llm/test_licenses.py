"""Licence notices against a plain search over small made-up texts."""

import random
import re

import pytest

from ludoscope.llm.licenses import PHRASES, evaluate, find_licenses, postfix


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        for k in range(len(words)):
            if words[k:k + len(parts)] == parts:
                places.append(k)
                labels.add(label)
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)))


def test_phrases_equal_plain_search(spark):
    rng = random.Random(2)
    parts = ["under", "the", "MIT", "license", "Apache", "version", "2", "0", "cc", "by", "nc", "é", "İ"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "\n", ", ", "-", "/", "\x00"]) for _ in range(300))
             for _ in range(60)]
    texts += [" ".join(PHRASES) * 3, "under the MIT Licence", "cc by nc", "CC-BY-NC 4.0 cc by nc by nc", "", None, " .\n",
              "under the mit license" + " x" * 300_000 + " under the mit license", " " * 1_000_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "cc by nc", "x"), (0, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, labels string")
    got = find_licenses(docs).collect()
    by_id = dict(enumerate(texts)) | {None: "cc by nc"}
    assert len(got) == len(rows)
    for r in got:
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == plain(by_id[r["doc_id"]])
        assert set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) | {""}
        assert 0 <= r["score"] <= 1


@pytest.mark.parametrize("text, order", [
    ("mit or apache-2.0 and isc", "mit apache-2.0 isc and or"),
    ("(mit or apache-2.0) and isc", "mit apache-2.0 or isc and"),
    ("gpl-2.0 with classpath-exception or mit", "gpl-2.0 classpath-exception with mit or"),
    ("mit some prose", "mit"), ("mit or", "mit"), ("mit and (isc or", "mit isc and"), ("( (", ""), ("or mit", ""),
    ("mit ) and isc", "mit"), ("((mit)", "mit")])
def test_expressions_in_evaluation_order(text, order):
    assert " ".join(postfix(re.findall(r"[()]|[^\s()]+", text))) == order


def test_expressions_are_evaluated():
    assert evaluate("mit or gpl-3.0-only") == ({"mit", "gpl-3.0-only"}, 0.1)
    assert evaluate("mit and (agpl-3.0 or lgpl-2.1)")[1] == 0.5
    names, score = evaluate("gpl-2.0 with classpath-exception-2.0")
    assert names == {"gpl-2.0 with classpath-exception-2.0"} and 0.4 < score < 0.5
    assert evaluate("(") == (set(), 0.0)


def test_tags_are_found(spark):
    text = "// SPDX-License-Identifier: (MIT OR GPL-2.0)\nother\n# spdx-license-identifier:" + " " * 100_000
    row = find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["labels"] == "gpl-2.0,mit" and row["score"] == 0.1 and row["n_base"] == 0
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
