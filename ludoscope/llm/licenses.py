"""Find licence notices in texts and tell how freely a text may be used.

One Aho-Corasick automaton looks for all notice phrases in the text's words, and another for
identifier tags in the text itself. The expression behind a tag, such as ``MIT OR (Apache-2.0
WITH LLVM-exception)``, is parsed by the shunting-yard method and evaluated: of
alternatives the freest counts, of joint licences the strictest, and an exception frees a little.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.llm.word_tables import slices

#: What separates words: ASCII other than letters and digits (texts are in lower case).
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases whose places are reported, with the licence they name.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Further phrases that only add a licence.
NOTICES = {
    "all rights reserved": "all-rights-reserved",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "released into the public domain": "public-domain",
    "redistribution and use in source and binary forms": "bsd",
}

#: Tags that announce a licence expression.
TAGS = ["spdx-license-identifier:", "license-expression:"]

#: How much a licence restricts use, from 0 (not at all) to 1 (no use). Licences are looked
#: up by their longest listed beginning, so that gpl covers gpl-3.0-only.
RESTRICTIONS = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "0bsd": 0.0,
    "mit": 0.1, "bsd": 0.1, "isc": 0.1, "apache": 0.1, "zlib": 0.1, "cc-by": 0.2,
    "mpl": 0.4, "epl": 0.4, "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.6, "agpl": 0.7,
    "cc-by-nd": 0.8, "cc-by-nc": 0.9, "all-rights-reserved": 1.0,
}
UNKNOWN = 0.8
#: Share of a licence's restriction that remains with an exception.
EXCEPTED = 0.8

EXPRESSION = re.compile(r"(?:[ \t]*+(?:[()]|[a-z0-9][a-z0-9.+:-]*+))++")
TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
STRENGTH = {"or": 1, "and": 2, "with": 3}


def restriction(licence: str) -> float:
    """How much one licence restricts use."""
    known = [k for k in RESTRICTIONS if licence == k or licence.startswith(k + "-")]
    return RESTRICTIONS[max(known, key=len)] if known else UNKNOWN


def postfix(tokens: list[str]) -> list[str]:
    """Licences and operators of an expression in evaluation order (shunting-yard).

    Stops where the expression does, such as at a licence without an operator before it.
    Unclosed and unopened parentheses are passed over.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in tokens:
        if token in STRENGTH:
            if operand_next:
                break
            while waiting and waiting[-1] != "(" and STRENGTH[waiting[-1]] >= STRENGTH[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        elif token == ")":
            if operand_next or "(" not in waiting:
                break
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif not operand_next:
            break
        elif token == "(":
            waiting.append(token)
        else:
            out.append(token)
            operand_next = False
    while operand_next and waiting:  # the last operator has nothing to apply to
        operand_next = waiting.pop() == "("
    return out + [t for t in reversed(waiting) if t != "("]


def evaluate(expression: str) -> tuple[set[str], float]:
    """Licences named by an expression in lower case, and how much it restricts use."""
    names: set[str] = set()
    values: list[tuple[float, str]] = []
    for token in postfix(TOKEN.findall(expression)):
        if token not in STRENGTH:
            values.append((restriction(token), token))
            continue
        (second, exception), (first, licence) = values.pop(), values.pop()
        if token == "with":
            names.discard(exception)
            values.append((first * EXCEPTED, f"{licence} with {exception}"))
        else:
            names |= {licence, exception}
            values.append((min(first, second) if token == "or" else max(first, second), ""))
    if not values:
        return set(), 0.0
    return (names | {values[-1][1]}) - {""}, values[-1][0]


def _automaton(entries: dict[str, tuple]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for text, value in entries.items():
        found.add_word(text, value)
    found.make_automaton()
    return found


class Scanner:
    """Automata over all phrases and tags."""

    def __init__(self):
        listed = {f" {p} ": (len(p) + 1, label, True) for p, label in PHRASES.items()}
        extra = {f" {p} ": (len(p) + 1, label, False) for p, label in NOTICES.items()}
        self.phrases = _automaton(extra | listed)
        self.tags = _automaton({t: (t,) for t in TAGS})

    def scan(self, text: str, words: str) -> tuple:
        """Findings of one text in lower case and its words, with one space around each."""
        places, base, labels, score = [], set(), set(), 0.0
        for end, (size, label, is_listed) in self.phrases.iter(words):
            if is_listed:
                places.append(end - size)
                base.add(label)
            labels.add(label)
            score = max(score, restriction(label))
        for end, _ in self.tags.iter(text):
            if behind := EXPRESSION.match(text, end + 1):
                names, value = evaluate(behind[0])
                labels |= names
                score = max(score, value)
        first, last = (words.count(" ", 0, p) for p in (min(places), max(places))) if places else (None, None)
        return len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scanner = Scanner()
    for batch in batches:
        for part in slices(batch, "text"):
            texts = part["text"]
            words = pc.binary_join_element_wise(
                "", pc.utf8_trim(pc.replace_substring_regex(texts, GAPS, " "), " "), "", " ")
            spaces = pc.count_substring(words, " ").to_numpy(zero_copy_only=False)
            counts = np.where(pc.equal(words, "  ").to_numpy(zero_copy_only=False), 0, spaces - 1)
            found = [scanner.scan(t.as_py(), w.as_py()) for t, w in zip(texts, words)]
            columns = list(zip(*found))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(counts, pa.int64()), *map(pa.array, columns, types)],
                ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of each whole text.

    Returns the id, n_words, the places of the listed phrases (n_base, and the first and last as
    first_word and last_word, counted in words from 0), their licences (base_labels), all
    licences found (labels; sorted, joined by commas) and score: how much the strictest notice
    restricts use, 0 without any. Words are runs of letters and digits, A-Z in lower case.
    Null and empty texts have no words. Ids may be null or repeated; other columns are not read.
    """
    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), ascii_uppercase, ascii_lowercase)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    return rows.mapInArrow(
        _scan_batches, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_base long, first_word long, "
                       "last_word long, base_labels string, labels string, score double") \
        .withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
