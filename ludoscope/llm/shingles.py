"""Word shingles of texts, as 64-bit hashes.

Words are runs of letters, marks and digits in lower case, so case and
punctuation make no difference. Spark hashes the words; the functions below
turn whole Arrow batches of hashed words into shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{M}\p{N}]+"
SIZE = 5


def words(text: Column) -> Column:
    """The words of a text in order (none for null)."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def word_hashes(text: Column) -> Column:
    """64-bit hashes of a text's words in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits are usable."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(hashed: pa.ListArray, size: int = SIZE) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all rows end to end, and each row's offsets into them.

    A row with 1 to ``size`` - 1 words has one shingle of all its words.
    """
    offsets = hashed.offsets.to_numpy().astype(np.int64)
    values = hashed.values.to_numpy(zero_copy_only=False).view(np.uint64)
    counts = np.diff(offsets)
    per_row = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(per_row)])
    first = np.repeat(offsets[:-1] - ends[:-1], per_row) + np.arange(ends[-1])
    limit = np.repeat(offsets[1:], per_row)
    values = np.concatenate([values, np.zeros(size, np.uint64)])
    out = np.zeros(len(first), np.uint64)
    for k in range(size):
        word = np.where(first + k < limit, values[first + k], np.uint64(0))
        out = out * np.uint64(0x9E3779B97F4A7C15) + word
    return mix(out), ends


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Join batches sorted by ``key`` into tables of about ``rows`` that split no group."""
    held: list[pa.RecordBatch] = []
    waiting = 0
    for batch in batches:
        held.append(batch)
        waiting += batch.num_rows
        if waiting >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1], side="left"))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
                waiting -= cut
    if waiting:
        yield pa.Table.from_batches(held).combine_chunks()
