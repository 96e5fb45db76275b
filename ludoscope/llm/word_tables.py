"""Distinct words of a batch of texts, so that per-word work is done once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 24_000_000


def slices(batch: pa.RecordBatch, text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with about ``limit`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


class WordTable:
    """The space-separated words of ``texts`` (no nulls).

    ``words`` are the distinct words, ``index`` the place of every word of
    every text among them, and ``starts`` and ``ends`` the text's part of ``index``.
    """

    def __init__(self, texts: pa.Array):
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        self.words: pa.Array = coded.dictionary
        self.index = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        self.ends = np.cumsum(sizes, dtype=np.int64)
        self.starts = self.ends - sizes

    def oddly_spaced(self) -> np.ndarray:
        """Per text, whether a space stands at its ends or beside other white space."""
        trimmed = pc.utf8_trim_whitespace(self.words)
        odd = pc.or_(pc.not_equal(trimmed, self.words), pc.equal(trimmed, ""))
        return self.sums(odd.to_numpy(zero_copy_only=False).astype(np.int64)) > 0

    def sums(self, per_word: np.ndarray) -> np.ndarray:
        """Per text, the sum of its words' values."""
        total = np.concatenate([[0], np.cumsum(per_word[self.index])])
        return total[self.ends] - total[self.starts]
