"""Token counts of a byte-fallback BPE vocabulary, by a compiled transducer.

The vocabulary is compiled into a deterministic transducer over characters.
Its state after some text is everything that later characters can still
change: each fragment at the end of the text that may grow into a vocabulary
piece, the token that ends before that fragment, and how many tokens fewer the
text had there. A transition carries the number of tokens it adds (which may
be negative when pieces merge), so the sum over a text is its token count.
States and transitions are built when a text first needs them.

No piece continues past a space that follows other text, so the transducer is
back in its start state at every such boundary. Two things follow. The path
through a whole word is remembered as one transition, which makes common words
one lookup. And a long text can be cut anywhere: each chunk yields a small
state map (the open text before its first boundary, the tokens between, the
open text after its last boundary), and maps of neighbouring chunks compose
associatively, so that chunks of one text are counted by many tasks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.llm.word_tables import WordTable, slices

SPACE = "▁"
CHUNK_CHARS = 500_000
REMEMBERED_WORDS = 600_000
REMEMBERED_STATES = 250_000
UNITS = re.compile(" *[^ ]+| +")


class _Words(dict):
    """Tokens per word, walked through the transducer at first sight."""

    def __init__(self, walk):
        super().__init__()
        self.walk = walk

    def __missing__(self, word: str) -> int:
        self[word] = tokens = self.walk(word.replace(" ", SPACE))
        return tokens


class CountingTransducer:
    """Counts tokens of texts as the vocabulary's own library does."""

    def __init__(self, model_file: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                       or model.is_unused(i))]
        self.rank = {model.id_to_piece(i): -model.get_score(i) for i in ids}
        self.prefixes = {p[:n] for p in self.rank for n in range(1, len(p))}
        self.whole = lru_cache(maxsize=None)(lambda piece: self._merge(piece) == [piece])
        self.adjacent = lru_cache(maxsize=400_000)(
            lambda left, right: self._merge(left + right) == [left, right])
        self._reset()
        self.words = _Words(self._walk)
        probe = "Ab  c\n\té ½ﬁ \U0001d11e x"
        if self.count(probe) != len(model.encode(probe)):
            raise ValueError(f"{model_file} is not a BPE model with byte fallback "
                             "that takes text as it is")

    def _reset(self) -> None:
        start = (("", None, 0),)
        self.states = {start: 0}
        self.live = [start]
        self.steps: list[dict[str, tuple[int, int]]] = [{}]

    def _merge(self, text: str) -> list[str]:
        """Pieces of ``text``: the best-ranked neighbours merge first, from the left."""
        parts = list(text)
        while len(parts) > 1:
            best, at = min((self.rank.get(a + b, float("inf")), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == float("inf"):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compile(self, state: int, char: str) -> tuple[int, int]:
        """The transition of ``state`` on ``char``: next state, tokens added."""
        token, count, grown = None, None, []
        for fragment, before, tokens in reversed(self.live[state]):
            longer = fragment + char
            if count is None and longer in self.rank and self.whole(longer) \
                    and (before is None or self.adjacent(before, longer)):
                token, count = longer, tokens + 1
            if longer in self.prefixes:
                grown.append((longer, before, tokens))
        if count is None:  # no piece holds the character: one token per UTF-8 byte
            count, grown = len(char.encode("utf-8", "replace")), []
        live = (("", token, 0), *[(f, b, n - count) for f, b, n in reversed(grown)])
        after = self.states.get(live)
        if after is None:
            after = self.states[live] = len(self.live)
            self.live.append(live)
            self.steps.append({})
        self.steps[state][char] = after, count
        return after, count

    def _walk(self, word: str) -> int:
        if len(self.live) > REMEMBERED_STATES:
            self._reset()
        state = total = 0
        steps = self.steps
        for char in word:
            step = steps[state].get(char) or self._compile(state, char)
            state = step[0]
            total += step[1]
        return total

    def count_units(self, units: list[str]) -> int:
        """Tokens of units that each run from one boundary to the next."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        return sum(map(self.words.__getitem__, units))

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        return self.count_units(units_of(" " + text)) if text else 0

    def count_many(self, texts: pa.Array) -> list[int]:
        """Tokens of each text; a word that several of them share is looked up once."""
        table = WordTable(texts)
        words = table.words.to_numpy(zero_copy_only=False).tolist()
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        tokens = np.fromiter((self.words[" " + w] for w in words), np.int64, len(words))
        alone = table.oddly_spaced() | pc.match_substring(texts, SPACE) \
            .to_numpy(zero_copy_only=False)
        return [self.count(texts[i].as_py()) if alone[i] else n
                for i, n in enumerate(table.sums(tokens).tolist())]


def units_of(text: str) -> list[str]:
    """Cut a text at each space that follows another character."""
    text = text.replace(SPACE, " ")
    if "  " in text or text[:1] != " " or text[-1:] == " ":
        return UNITS.findall(text)
    return [" " + w for w in text[1:].split(" ")]


def chunk_map(count: CountingTransducer, text: str, first: bool, last: bool) -> tuple:
    """State map of a chunk: (open text, None, None) or (head, tokens, tail).

    ``first`` and ``last`` say that the text begins or ends with this chunk,
    which closes that side.
    """
    text = (" " + text if first else text).replace(SPACE, " ")
    units = units_of(text)
    if first and last:
        return "", count.count_units(units), ""
    head = "" if first else units.pop(0) if units else ""
    if not first and not units and not last:
        return head, None, None
    tail = "" if last or not units else units.pop()
    return head, count.count_units(units), tail


def compose(count: CountingTransducer, left: tuple, right: tuple) -> tuple:
    """The state map of two neighbouring chunks taken together."""
    if left[1] is None and right[1] is None:
        return left[0] + right[0], None, None
    if left[1] is None:
        return left[0] + right[0], right[1], right[2]
    if right[1] is None:
        return left[0], left[1], left[2] + right[0]
    return left[0], left[1] + right[1] + count.count_units(units_of(left[2] + right[0])), right[2]


@lru_cache(maxsize=2)
def _transducer(model_file: str) -> CountingTransducer:
    return CountingTransducer(model_file)


def _chunks(text: Column, chars: int) -> Column:
    """Pieces of at most ``chars`` characters, in order; mostly the text itself."""
    starts = F.sequence(F.lit(1), F.length(text), F.lit(chars))
    return F.when(F.length(text) > chars,
                  F.transform(starts, lambda at: F.substring(text, at, F.lit(chars)))) \
        .otherwise(F.array(text))


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id",
                 text_col: str = "text", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Per row of ``docs``: its id, n_bytes (UTF-8) and n_tokens.

    Null texts count as empty (0 bytes, 0 tokens). Ids may be null or
    repeated; every row gets its own result. Other columns are not read.
    Texts over ``chunk_chars`` are counted in chunks, by several tasks.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    chunks = rows.withColumn("row", F.monotonically_increasing_id()) \
        .select("id", "row", F.length("text").alias("chars"),
                F.posexplode(_chunks(F.col("text"), chunk_chars)).alias("chunk", "part")) \
        .select("id", "row", "chunk", (F.col("chunk") == 0).alias("first"),
                ((F.col("chunk") + 1) * F.lit(chunk_chars) >= F.col("chars")).alias("last"),
                "part")
    id_type = rows.schema["id"].dataType.simpleString()

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _transducer(model_file)
        for part in (s for b in batches for s in slices(b, "part")):
            ids, row, chunk, first, last, text = part.columns
            tokens = count.count_many(text)
            whole = pc.and_(first, last)
            maps = [("", n, "") if alone
                    else chunk_map(count, text[i].as_py(), first[i].as_py(), last[i].as_py())
                    for i, (n, alone) in enumerate(zip(tokens, whole.to_pylist()))]
            head, tokens, tail = zip(*maps)
            yield pa.RecordBatch.from_arrays(
                [ids, row, chunk, pc.cast(pc.binary_length(text), pa.int64()),
                 pa.array(head, pa.string()), pa.array(tokens, pa.int64()),
                 pa.array(tail, pa.string())],
                ["id", "row", "chunk", "n_bytes", "head", "tokens", "tail"])

    def join_maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _transducer(model_file)
        for batch in batches:
            ids, n_bytes, maps = batch.columns
            totals = [reduce(lambda a, b: compose(count, a, b),
                             [(m["head"], m["tokens"], m["tail"]) for m in row])[1]
                      for row in maps.to_pylist()]
            yield pa.RecordBatch.from_arrays([ids, n_bytes, pa.array(totals, pa.int64())],
                                             [id_col, "n_bytes", "n_tokens"])

    mapped = chunks.mapInArrow(
        map_chunks, f"id {id_type}, row long, chunk int, n_bytes long, "
                    "head string, tokens long, tail string")
    texts = mapped.groupBy("row").agg(
        F.first("id").alias("id"), F.sum("n_bytes").alias("n_bytes"),
        F.sort_array(F.collect_list(F.struct("chunk", "head", "tokens", "tail"))).alias("maps"))
    return texts.select("id", "n_bytes", "maps").mapInArrow(
        join_maps, f"`{id_col}` {id_type}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit``."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), model)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
