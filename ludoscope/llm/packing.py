"""Pack tokenized documents into training sequences of a fixed capacity.

Documents become pieces of at most ``capacity`` tokens, and pieces are packed
best-fit decreasing: longest first, each into the fullest sequence that still
holds it. Every partition packs its own pieces, and a lower bound from
dual-feasible functions tells how many sequences those pieces need at least.
A partition that meets its bound is certified: no packing of it is shorter.
Partitions with a gap keep their full sequences and hand the documents of the
others to an exchange, where fewer, newly mixed partitions pack them again,
until every partition is certified or an exchange no longer saves a sequence.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.llm.word_tables import WordTable, slices
from ludoscope.session import stored

CAPACITY = 2048
SEPARATOR = 0
#: Pieces one task packs at a time.
PIECES_PER_TASK = 25_000

#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"
#: White space that is split off by hand: the pattern above can't look so far ahead.
LONG_RUN = 100_000
LONG_SPACE = regex.compile(rf"\p{{White_Space}}{{{LONG_RUN},}}+")


class ByteTokenizer:
    """Token ids of texts under a byte-level BPE vocabulary given as merge ranks."""

    def __init__(self, ranks_file: str):
        import tiktoken
        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank)
                     for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
            special_tokens={END_OF_TEXT: len(ranks)})
        self.token_bytes = np.zeros(len(ranks) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.token_bytes[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        ids: list[int] = []
        at = 0
        for run in LONG_SPACE.finditer(text) if len(text) >= LONG_RUN else ():
            # The last character of white space may belong to the word behind it.
            end = run.end() - (run.end() < len(text))
            ids += self.encoding.encode(text[at:run.start()], allowed_special="all")
            ids += self.encoding._encode_single_piece(text[run.start():end])
            at = end
        return np.array(ids + self.encoding.encode(text[at:], allowed_special="all"), dtype="<u4")

    def encode_many(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text.

        No token joins a word with a single space after it. So each distinct
        word, with the space before it, is tokenized once for the whole batch;
        only texts with other spacing or control strings are tokenized alone.
        """
        spaced = np.zeros(len(texts), bool)
        for i in np.flatnonzero(pc.binary_length(texts).to_numpy() >= LONG_RUN):
            spaced[i] = LONG_SPACE.search(texts[i].as_py()) is not None
        table = WordTable(pc.if_else(pa.array(spaced), "", texts) if spaced.any() else texts)
        alone = spaced | table.oddly_spaced() | pc.match_substring(texts, END_OF_TEXT) \
            .to_numpy(zero_copy_only=False)
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(table.words)], table.words), " ")
        ids = self.encoding.encode_to_numpy(" " + joined[0].as_py(), disallowed_special=()).astype("<u4")
        word_ends = np.cumsum(pc.binary_length(table.words).to_numpy().astype(np.int64) + 1)
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), word_ends) + 1
        # A text's first word has no space before it.
        first = [self.encode(w) for w in table.words.take(pa.array(table.index[table.starts]))
                 .to_pylist()]
        starts = np.concatenate([[0], ends[:-1], len(ids) + np.cumsum([0, *map(len, first[:-1])])])
        sizes = np.concatenate([np.diff(ends, prepend=0), [len(f) for f in first]])
        ids = np.concatenate([ids, *first])
        index = table.index
        index[table.starts] = len(table.words) + np.arange(len(first))
        size = sizes[index]
        stop = np.cumsum(size)
        flat = ids[np.repeat(starts[index] - (stop - size), size) + np.arange(stop[-1])]
        split = np.split(flat, stop[table.ends - 1][:-1])
        return [self.encode(texts[i].as_py()) if alone[i] else split[i] for i in range(len(texts))]


@lru_cache(maxsize=2)
def _tokenizer(ranks_file: str) -> ByteTokenizer:
    return ByteTokenizer(ranks_file)


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens, separator included.

    Returns the id, piece (from 0), start (tokens of the document before it),
    length and token_ids (unsigned 32-bit, little-endian). A document is its
    text's tokens and a separator, so an empty or null text is one token. Only
    documents over ``capacity`` are cut; then the first piece takes the
    remainder and all others are full. Ids may be null or repeated. Other
    columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks_file)
        end = np.array([SEPARATOR], dtype="<u4")
        for part in (s for b in batches for s in slices(b, "text")):
            row, piece, start, length, tokens = [], [], [], [], []
            for i, ids in enumerate(tokenizer.encode_many(part["text"])):
                ids = np.concatenate([ids, end])
                at = (len(ids) - 1) % capacity + 1
                for k, (a, b) in enumerate(zip([0, *range(at, len(ids), capacity)],
                                               range(at, len(ids) + 1, capacity))):
                    row.append(i), piece.append(k), start.append(a), length.append(b - a)
                    tokens.append(ids[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [part["id"].take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(tokens, pa.binary())],
                [id_col, "piece", "start", "length", "token_ids"])

    return rows.mapInArrow(cut, f"`{id_col}` {id_type}, piece int, start long, "
                                "length long, token_ids binary")


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that items of these lengths need.

    Each threshold t gives a dual-feasible function: items over capacity - t
    count as a whole bin, items under t count nothing, others their length.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    longer = np.concatenate([np.cumsum(count[::-1])[::-1], [0]])
    weight = np.concatenate([[0], np.cumsum(count * np.arange(capacity + 1))])
    t = np.arange(capacity // 2 + 1)
    between = weight[capacity - t + 1] - weight[t]
    return int(np.max(longer[capacity - t + 1] + -(-between // capacity)))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each item's bin and offset, and each bin's fill."""
    bins = np.empty(len(lengths), dtype=np.int64)
    offsets = np.empty(len(lengths), dtype=np.int64)
    fill: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin with room r is open
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(fill)
            fill.append(0)
        bins[item], offsets[item] = chosen, fill[chosen]
        fill[chosen] += size
        room -= size
        if room:
            by_room[room].append(chosen)
            rooms |= 1 << room
    return bins, offsets, np.array(fill, dtype=np.int64)


def pack(pieces: DataFrame, capacity: int = CAPACITY,
         pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Place pieces (any columns with a ``length`` from 1 to ``capacity``) in sequences.

    Adds sequence_id and offset: the pieces of a sequence lie side by side from
    0 and never exceed the capacity. Every row is placed, repeated rows included.
    """
    spark = pieces.sparkSession
    names = pieces.columns
    placed_schema = pieces.select(*names, F.lit(0).cast("long").alias("sequence_id"),
                                  F.lit(0).cast("long").alias("offset"),
                                  F.lit(True).alias("settled"), F.lit(0).cast("long").alias("gap")).schema

    def place(round_no: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext
            got = [b for b in batches if b.num_rows]
            if not got:
                return
            table = pa.Table.from_batches(got).combine_chunks()
            lengths = table["length"].to_numpy().astype(np.int64)
            bins, offsets, fill = best_fit(lengths, capacity)
            gap = len(fill) - fewest_bins(lengths, capacity)
            settled = np.full(len(bins), True) if gap == 0 else fill[bins] == capacity
            # Unique over rounds (8 bits), partitions (24) and sequences of one (31).
            first = (round_no << 55) | (TaskContext.get().partitionId() << 31)
            for name, column in (("sequence_id", first + bins), ("offset", offsets),
                                 ("settled", settled),
                                 ("gap", np.where(np.arange(len(bins)) == 0, gap, 0))):
                table = table.append_column(name, pa.array(column))
            yield from table.to_batches(max_chunksize=10_000)
        return run

    waiting, done, before = stored(pieces, "pieces"), [], None
    for round_no in range(255):
        rows = waiting.count()
        tasks = max(1, -(-rows // pieces_per_task))
        mixed = waiting.repartition(tasks, F.xxhash64(F.lit(round_no), *names))
        placed = stored(mixed.mapInArrow(place(round_no), placed_schema), "placed")
        bins, gap = placed.agg(
            F.count(F.when(~F.col("settled") & (F.col("offset") == 0), 1)),
            F.coalesce(F.sum("gap"), F.lit(0))).first()
        if gap == 0 or tasks == 1 or (before is not None and gap >= before):
            done.append(placed)
            break
        done.append(placed.where("settled"))
        waiting, before = placed.where("NOT settled").select(*names), gap
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select(*names, "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, length and joined token_ids.

    ``packed`` is the result of ``pack`` over pieces that carry token_ids.
    """
    parts = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias("parts"))
    return parts.select("sequence_id", "length", F.aggregate(
        "parts", F.lit(b""), lambda joined, p: F.concat(joined, p["token_ids"])).alias("token_ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_corpus(spark.read.parquet(f"{folder}/documents.parquet"), ranks)


def pack_corpus(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Pack ``docs``: places of all pieces, with a checksum of each one's ids."""
    pieces = token_pieces(docs, ranks_file).select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32",
                               "sequence_id", "offset")
