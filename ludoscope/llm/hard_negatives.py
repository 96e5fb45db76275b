"""Mine hard negatives: rows of another label that an anchor's scores barely set apart.

Anchors search all rows exactly. Rows are dealt into blocks and stored by column.
An anchor reads the columns in descending order of its own components' size. After each few
columns, the least and greatest values of those still unread bound every score, and
rows that can no longer matter leave the anchor's bitmap of candidates. Few rows are read to the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludoscope.session import stored

#: Rows that one task holds in memory at a time.
BLOCK_ROWS = 50_000
#: Columns read between two looks at the bounds.
STEP = 8
#: Components are rounded down to multiples of 1/SCALE, so that scores are exact.
SCALE = 256


class Block:
    """Rows of one block, column by column; of rows that share an id the first."""

    def __init__(self, rows: pa.Table):
        ids = rows["id"].to_numpy()
        first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        self.ids, self.labels = ids[first], rows["label"].to_numpy()[first]
        self.columns = np.ascontiguousarray(_matrix(rows["vector"], 0)[first].T)
        self.least, self.greatest = self.columns.min(axis=1), self.columns.max(axis=1)

    def search(self, anchor: np.ndarray, live: np.ndarray, prune) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the bitmap ``live`` that outlast ``prune``, and their scores.

        ``prune(low, high)`` says from the bounds of the scores which rows still matter.
        """
        width = min(len(anchor), len(self.columns))
        order = np.argsort(-np.abs(anchor[:width]), kind="stable")
        ends = anchor[order] * self.least[order], anchor[order] * self.greatest[order]
        left_low = np.append(np.cumsum(np.minimum(*ends)[::-1])[::-1], 0)
        left_high = np.append(np.cumsum(np.maximum(*ends)[::-1])[::-1], 0)
        rows = np.flatnonzero(live)
        score = np.zeros(len(rows))
        for at in range(0, width, STEP):
            read = order[at:at + STEP]
            score += anchor[read] @ self.columns[np.ix_(read, rows)]
            done = min(at + STEP, width)
            kept = prune(score + left_low[done], score + left_high[done])
            rows, score = rows[kept], score[kept]
        return rows, score

    def best(self, rows: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
        """Places of the ``count`` greatest scores, equal ones by id."""
        return np.lexsort((self.ids[rows], -score))[:count]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones filled up with zeros."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(
        lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return out


def _kth(values: np.ndarray, count: int) -> float:
    """The ``count``-th greatest value, or minus infinity."""
    return -np.partition(-values, count - 1)[count - 1] if len(values) >= count else -np.inf


def _positives(count: int):
    """Each anchor's best rows of its own label in a block."""
    def search(block: Block, anchor: dict, vector: np.ndarray) -> Iterator[tuple]:
        rows, score = block.search(
            vector, (block.labels == anchor["label"]) & (block.ids != anchor["id"]),
            lambda low, high: high >= _kth(low, count))
        for k in block.best(rows, score, count):
            yield anchor["id"], None, None, block.ids[rows[k]], score[k]
    return search


def _negatives(count: int, band: tuple[int, int]):
    """Each anchor's best rows of other labels in a block, per positive and within its band."""
    def search(block: Block, anchor: dict, vector: np.ndarray) -> Iterator[tuple]:
        windows = [(band[0] * p["score"], band[1] * p["score"], p) for p in anchor["positives"]]

        def matters(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            kept = np.zeros(len(low), bool)
            for least, most, _ in windows:
                sure = (100 * low >= least) & (100 * high <= most)
                kept |= (100 * high >= least) & (100 * low <= most) & (high >= _kth(low[sure], count))
            return kept

        rows, score = block.search(vector, block.labels != anchor["label"], matters)
        for least, most, positive in windows:
            within = np.flatnonzero((100 * score >= least) & (100 * score <= most))
            for k in within[block.best(rows[within], score[within], count)]:
                yield anchor["id"], positive["id"], positive["score"], block.ids[rows[k]], score[k]
    return search


def _search_blocks(search):
    """Run ``search`` for every anchor over the block that it was sent to.

    Batches come sorted by block, rows before anchors; anchors pass through one by one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        block, number = None, None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            part = table["block"].to_numpy() * 2 + table["is_anchor"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                piece, at = table.slice(a, b - a), int(part[a]) // 2
                if at != number:
                    held, block, number = [], None, at
                if not part[a] % 2:
                    held.append(piece)
                    continue
                if held:
                    block, held = Block(pa.concat_tables(held)), []
                if block is None:  # no rows were dealt to this block
                    continue
                vectors = _matrix(piece["vector"], 0)
                anchors = piece.select(["id", "label", "positives"]).to_pylist()
                found = [row for anchor, vector in zip(anchors, vectors)
                         for row in search(block, anchor, vector)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[k] for row in found], pa.int64()) for k in range(3)]
                    + [pa.array([int(row[k]) for row in found], pa.int64()) for k in (3, 4)],
                    ["anchor_id", "positive_id", "positive_score", "id", "score"])
    return run


def _best_of_all(rows: DataFrame, anchors: DataFrame, blocks: int, search, count: int) -> DataFrame:
    """Best rows per anchor and positive over all blocks, with their rank from 1."""
    sent = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .withColumn("is_anchor", F.lit(1))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")) \
        .withColumn("is_anchor", F.lit(0)) \
        .withColumn("positives", F.lit(None).cast(anchors.schema["positives"].dataType))
    found = dealt.unionByName(sent).repartitionById(blocks, "block") \
        .sortWithinPartitions("block", "is_anchor", "id", "label", "vector") \
        .mapInArrow(_search_blocks(search),
                    "anchor_id long, positive_id long, positive_score long, id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   band: tuple[int, int] = (30, 90), id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding") -> DataFrame:
    """The best-scoring rows of other labels within a band below each positive's score.

    ``is_anchor`` is a condition on ``rows``. An anchor's positives are its ``positives``
    best other rows of the same label; a negative's score is within ``band`` percent of the
    positive's, so a positive below zero has none. Scores are inner products of components rounded down to 1/256, times
    65,536; they are exact up to 2**53. Equal scores go by id. Returns anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score.

    Rows with a null id or label, or with a null, infinite or undefined component, take no
    part; of rows that share an id only the least does. Shorter vectors count as ending in
    zeros. Other columns are not read.
    """
    usable = stored(rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("chosen"))
        .where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
        .where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))), "vectors")
    spark = rows.sparkSession
    # Small tables get a block per core, large ones blocks of a fixed size.
    blocks = max(-(-usable.count() // BLOCK_ROWS), spark.sparkContext.defaultParallelism)
    pair = "array<struct<id: bigint, score: bigint>>"
    anchors = usable.where("chosen").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")) \
        .select("id", "row.*")
    usable = usable.drop("chosen")
    near = _best_of_all(usable, anchors.withColumn("positives", F.lit(None).cast(pair)), blocks,
                        _positives(positives), positives) \
        .groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    known = stored(anchors.join(near.withColumnRenamed("anchor_id", "id"), "id"), "anchors")
    return _best_of_all(usable, known, blocks, _negatives(negatives, band), negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
