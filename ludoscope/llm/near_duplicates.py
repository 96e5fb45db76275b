"""Find every pair of documents whose word shingles are alike.

Similarity is the Jaccard index of the documents' sets of five-word shingles.

1. Documents with equal sets form one node, so exact copies cost nothing later.
2. Nodes that agree on all min-hashes of a band meet in a bucket. With 26 bands
   of 4, a pair at the threshold misses all buckets once in a million times.
3. In a bucket, pairs compare their min-hashes step by step. A pair is dropped
   as soon as the posterior probability that it reaches the threshold falls
   below a tolerance. What remains connects nodes into groups of candidates.
4. In each group every pair is verified on the exact sets. Only counts and
   connections leave the task, never the pairs.

Large buckets and groups are dealt out in blocks: every pair of blocks is one
unit of work, so no task ever needs a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.llm.rows import ROW, numbered
from ludoscope.llm.shingles import shingles, whole_groups, word_hashes
from ludoscope.operators.graph import connected_components
from ludoscope.session import stored

THRESHOLD = 0.8
BANDS, BAND_HASHES = 26, 4
HASHES = BANDS * BAND_HASHES
#: Drop a pair when it reaches the threshold with less than this probability.
TOLERANCE = 1e-5
#: Min-hashes compared before each decision.
STEPS = (8, 16, 32, 64, HASHES)
#: Members that one block of a bucket or of a group of candidates holds.
BUCKET_BLOCK, GROUP_BLOCK = 1000, 300


@lru_cache(maxsize=8)
def fewest_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """For each step, the matches below which a pair is dropped.

    Min-hashes are kept as one byte, which agrees by chance once in 256 times.
    Under a uniform prior, the posterior that a similarity behind k matches of
    m is at least s is the chance of at most k successes in m + 1 draws at s.
    """
    s = threshold + (1 - threshold) / 256
    least = []
    for m in STEPS:
        chance, k = 0.0, -1
        while chance < tolerance:
            k += 1
            chance += comb(m + 1, k) * s ** k * (1 - s) ** (m + 1 - k)
        least.append(k)
    return tuple(least)


def min_hashes(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Min-hashes (rows by HASHES) of the non-empty rows of shingles."""
    rng = np.random.default_rng(20_011)
    factors = rng.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 2**32, HASHES, dtype=np.uint32)
    starts = ends[:-1][np.diff(ends) > 0]
    low, high = values.astype(np.uint32), (values >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), HASHES), np.uint32)
    for i in range(HASHES):
        if len(starts):
            out[:, i] = np.minimum.reduceat(low * factors[i] + (high ^ shifts[i]), starts)
    return out


def set_key(values: np.ndarray) -> int:
    """A 64-bit name for a set of shingles, given in order."""
    return int.from_bytes(blake2b(values.tobytes(), digest_size=8).digest(), "little", signed=True)


def _signatures(id_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                values, ends = shingles(part["words"])
                filled = np.diff(ends) > 0
                hashes = min_hashes(values, ends)
                bands = hashes.reshape(-1, BANDS, BAND_HASHES)
                nodes = np.array([set_key(np.unique(values[a:b])) for a, b in
                                  zip(ends[:-1][filled], ends[1:][filled])], np.int64)
                band_keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2]).copy()
                for k in range(BAND_HASHES):
                    band_keys = (band_keys ^ bands[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
                    band_keys ^= band_keys >> np.uint64(29)
                yield pa.RecordBatch.from_arrays(
                    [part[id_col].filter(pa.array(filled)), pa.array(nodes),
                     pa.ListArray.from_arrays(np.arange(0, band_keys.size + 1, BANDS, np.int32),
                                              pa.array(band_keys.reshape(-1).view(np.int64))),
                     pa.array([row.tobytes() for row in hashes.astype(np.uint8)], pa.binary())],
                    [id_col, "node", "bands", "signature"])
    return run


def _in_blocks(members: DataFrame, group: Column, size: Column, block: int) -> DataFrame:
    """Members of each group, once for every pair of blocks that they belong to.

    Adds ``task``, which names the group and the pair, and ``side``: 0 if all of
    the task's pairs count, else which of the two blocks the row is from.
    """
    blocks = F.ceil(size / block).cast("int")
    own = F.pmod(F.xxhash64(F.lit("block"), "node"), blocks).cast("int")
    return members.withColumn("blocks", blocks).withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("task", F.when(F.col("blocks") == 1, group).otherwise(
            F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))) \
        .withColumn("side", F.when(F.col("own") == F.col("other"), 0)
                    .when(F.col("own") < F.col("other"), 1).otherwise(2)) \
        .drop("blocks", "own", "other")


def connect(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` items, the least item connected to it by the pairs (a, b)."""
    root = np.arange(count)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _similar(threshold: float):
    """Connect the nodes of each bucket whose pairs survive the pruning."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = fewest_matches(threshold, TOLERANCE)
        for table in whole_groups(batches, "task", 20_000):
            task, node = table["task"].to_numpy(), table["node"].to_numpy()
            side = table["side"].to_numpy()
            signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8) \
                .reshape(-1, HASHES)
            left, right = [], []
            i = np.arange(len(task) - 1)
            for distance in range(1, len(task)):
                i = i[i + distance < len(task)]
                i = i[task[i] == task[i + distance]]
                if not len(i):
                    break
                a, b = i, i + distance
                keep = (side[a] == 0) | (side[a] != side[b])
                a, b = a[keep], b[keep]
                matches, done = np.zeros(len(a), np.int64), 0
                for step, needed in zip(STEPS, least):
                    matches += (signature[a, done:step] == signature[b, done:step]).sum(1)
                    keep, done = matches >= needed, step
                    a, b, matches = a[keep], b[keep], matches[keep]
                left.append(a), right.append(b)
            if not left:
                continue
            root = connect(len(task), np.concatenate(left), np.concatenate(right))
            linked = np.flatnonzero(root != np.arange(len(task)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[linked]), pa.array(node[root[linked]])], ["src", "dst"])
    return run


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    sizes = np.array([len(s) for s in sets])
    shared, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    width = 8192
    for at in range(0, len(shared), width):
        a, b = np.searchsorted(column, [at, at + width])
        present = np.zeros((len(sets), min(width, len(shared) - at)), np.float32)
        present[row[a:b], column[a:b] - at] = 1
        total += present @ present.T
    return total


def _verified(threshold: float):
    """Count each node's exact links within a task and connect linked nodes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", 2_000):
            values, ends = shingles(table["words"].combine_chunks())
            task, node = table["task"].to_numpy(), table["node"].to_numpy()
            copies, side = table["copies"].to_numpy(), table["side"].to_numpy()
            links, root = np.zeros(len(task), np.int64), np.arange(len(task))
            cuts = [0, *(np.flatnonzero(np.diff(task)) + 1).tolist(), len(task)]
            for a, b in zip(cuts, cuts[1:]):
                sets = [np.unique(values[ends[i]:ends[i + 1]]) for i in range(a, b)]
                # If an id repeats, its other texts come along, and so do copies.
                own = {set_key(s): i for i, s in reversed(list(enumerate(sets)))}
                extra = [i for i, n in enumerate(node[a:b].tolist()) if own.get(n) != i]
                size = np.array([len(s) for s in sets])
                both = _intersections(sets)
                # Compared in whole numbers, so that a similarity of exactly
                # the threshold counts.
                alike = both * 1000 >= round(threshold * 1000) * (size[:, None] + size - both)
                alike &= ((side[a:b, None] == 0) | (side[a:b, None] != side[a:b])) \
                    & (node[a:b, None] != node[a:b])
                alike[extra] = alike[:, extra] = False
                links[a:b] = alike @ copies[a:b]
                root[a:b] = a + connect(b - a, *np.nonzero(alike))
            yield pa.RecordBatch.from_arrays(
                [pa.array(node), pa.array(links), pa.array(node[root])], ["node", "links", "root"])
    return run


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, class_id and n_links.

    n_links counts the other rows with a similarity of at least ``threshold``.
    class_id is the least id among all rows that links connect. Rows without
    words, and rows with a null id (which have a null class), link to nothing.
    Ids may repeat: each row counts. Other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    named = rows.where("id IS NOT NULL")
    signed = stored(
        named.select("id", word_hashes(F.col("text")).alias("words")).mapInArrow(
            _signatures("id"), f"id {id_type}, node long, bands array<long>, signature binary"),
        "signatures")
    nodes = stored(signed.groupBy("node").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands"),
        F.first("signature").alias("signature")), "nodes")

    in_band = nodes.select("node", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    met = in_band.join(shared, "band").join(nodes.select("node", "signature"), "node")
    edges = _in_blocks(met, F.col("band"), F.col("size"), BUCKET_BLOCK) \
        .select("task", "side", "node", "signature") \
        .repartition("task").sortWithinPartitions("task") \
        .mapInArrow(_similar(threshold), "src long, dst long").distinct()
    edges = stored(edges, "candidates")
    touched = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    groups = connected_components(touched, edges)

    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    members = _in_blocks(groups.join(sizes, "component"), F.col("component"), F.col("size"),
                         GROUP_BLOCK) \
        .join(nodes.select("node", "id", "copies"), "node")
    texts = named.join(members, "id").select(
        "task", "side", "node", "copies", word_hashes(F.col("text")).alias("words"))
    verified = stored(
        texts.repartition("task").sortWithinPartitions("task")
        .mapInArrow(_verified(threshold), "node long, links long, root long"), "links")
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    linked = verified.where("node != root").select(F.col("node").alias("src"),
                                                   F.col("root").alias("dst"))
    classes = connected_components(linked.select(F.explode(F.array("src", "dst")).alias("node")),
                                   linked)
    known = nodes.select("node", "id", "copies").join(classes, "node", "left") \
        .join(links, "node", "left")
    least = known.where("component IS NOT NULL").groupBy("component") \
        .agg(F.min("id").alias("class_id"))
    known = known.join(least, "component", "left").select(
        "node", F.coalesce("class_id", "id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    found = signed.select("id", "node").join(known, "node").select("id", "class_id", "n_links")
    alone = rows.where((F.col("id").isNull()) | ~F.coalesce("text", F.lit("")).rlike(r"[\p{L}\p{M}\p{N}]")) \
        .select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return found.unionByName(alone).withColumnRenamed("id", id_col)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, that with the least id (null last)."""
    rows = numbered(docs)
    first = near_duplicates(rows, id_col=ROW).join(rows.select(ROW, "doc_id"), ROW).groupBy("class_id") \
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first"))
    return rows.join(first.select(f"first.{ROW}"), ROW, "left_semi").drop(ROW)
