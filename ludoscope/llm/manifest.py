"""A Merkle manifest of a dataset: one root hash, and a proof for every row.

The rows of a group, in order of their id, are the leaves of a tree in which up
to three neighbours become one node; the groups' roots form a tree of the same
kind. Whoever holds the root can check a single row with its proof alone.

The trees are climbed with windows. In each level, lag and lead at the fixed
distance of one and two nodes bring a node's siblings, masked by the node's slot in its
run and the run's length, and the first row of each run hashes the parent. Windows span
blocks of leaves that hold whole subtrees, so that a group of any size is spread over
many tasks; the blocks' tops are the leaves of the next climb.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludoscope.session import stored

FANOUT = 3
#: Levels climbed within one block of leaves.
LEVELS = 7
BLOCK = FANOUT ** LEVELS


def row_hash(*columns: str | Column) -> Column:
    """Hash of a row's values in order: ``-`` for null, else UTF-8 bytes, colon and value."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings in its proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(
        F.concat(level["before"], node, level["after"]), 256))


def proof_hash(proof: Column) -> Column:
    """One hash of all siblings of a proof, from the lowest level up, left to right."""
    return F.sha2(F.array_join(F.transform(
        proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _numbered(rows: DataFrame, tree: Column, order: list[Column]) -> tuple[DataFrame, int]:
    """``rows`` with their tree, place in it (``at``, from 0) and its size (``n``); the greatest size.

    Rows are sorted into ranges, and each range is numbered by itself; then the
    sizes of the earlier ranges are added.
    """
    placed = stored(rows.withColumn("tree", tree).repartitionByRange(F.col("tree"), *order)
                    .sortWithinPartitions(F.col("tree"), *order)
                    .withColumn("place", F.monotonically_increasing_id())
                    .withColumn("range", F.shiftright("place", 33)), "placed")
    ranges = placed.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(ranges.select("tree", "range", F.sum("size").over(whole).alias("n"), (
        F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("shift")), "starts")
    return placed.join(starts, ["tree", "range"]).withColumn("at", F.col("place") + F.col("shift")) \
        .drop("range", "place", "shift"), starts.agg(F.max("n")).first()[0] or 0


def _climb(nodes: DataFrame, levels: int) -> DataFrame:
    """Climb some levels within each block: adds ``top`` and ``path``, the siblings per level.

    All rows of a node carry its hash, so a sibling's stands one node further on. Only a
    tree's last node can be shorter; its hash is then that of the block's last row.
    """
    window = Window.partitionBy("tree", F.expr(f"at div {BLOCK}")).orderBy("at")
    so_far = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    nodes = nodes.withColumn("top", F.col("hash"))
    for level in range(levels):
        width = FANOUT ** level
        slot = F.expr(f"at div {width} % {FANOUT}")
        run = F.expr(f"least({FANOUT}, ceil(n / {width}) - at div {width * FANOUT} * {FANOUT})")
        before = F.concat(*[F.when(slot >= k, F.col(f"lag{k}")).otherwise("") for k in (2, 1)])
        after = F.concat(*[F.when(slot + k < run, F.col(f"lead{k}")).otherwise("") for k in (1, 2)])
        grows = F.col("n") > width
        parent = F.when(F.col("at") % (width * FANOUT) == 0, F.sha2(F.concat("top", after), 256))
        nodes = nodes.withColumns({
            **{f"lag{k}": F.lag("top", k * width).over(window) for k in (1, 2)},
            **{f"lead{k}": F.coalesce(F.lead("top", k * width).over(window), F.last("top").over(whole))
               for k in (1, 2)}}) \
            .withColumns({f"level{level}": F.when(grows, F.struct(before.alias("before"), after.alias("after"))),
                          "parent": parent}) \
            .withColumn("top", F.when(grows, F.last("parent", ignorenulls=True).over(so_far))
                        .otherwise(F.col("top")))
    steps = [f"level{k}" for k in range(levels)]
    path = F.filter(F.array(*steps), lambda step: step.isNotNull()) if steps else \
        F.array().cast("array<struct<before: string, after: string>>")
    return nodes.withColumn("path", path).drop("parent", "lag1", "lag2", "lead1", "lead2", *steps)


def _proven(nodes: DataFrame, size: int) -> DataFrame:
    """``nodes`` (tree, at, n, hash, others) with their tree's ``root`` and the ``path`` to it.

    ``size`` is the greatest number of nodes of a tree.
    """
    levels = next(k for k in range(LEVELS + 1) if FANOUT ** k >= min(size, BLOCK))
    climbed = stored(_climb(nodes, levels), "climbed")
    if size <= BLOCK:
        return climbed.withColumnRenamed("top", "root")
    tops = climbed.where(F.col("at") % BLOCK == 0).select(
        "tree", F.expr(f"at div {BLOCK}").alias("at"), F.ceil(F.col("n") / BLOCK).alias("n"),
        F.col("top").alias("hash"))
    upper = _proven(tops, -(-size // BLOCK)).select(
        "tree", F.col("at").alias("block"), "root", F.col("path").alias("rest"))
    return climbed.withColumn("block", F.expr(f"at div {BLOCK}")).join(upper, ["tree", "block"]) \
        .withColumn("path", F.concat("path", "rest")).drop("top", "block", "rest")


def manifest(rows: DataFrame, id_col: str = "doc_id", group_col: str = "source",
             leaf_col: str = "leaf") -> DataFrame:
    """Each row of ``rows`` with its group's root, the dataset's root and its proof.

    ``leaf_col`` holds the rows' hashes (see ``row_hash``). Returns ``row`` (a struct of
    all columns given, so that their names can't clash), ``subroot``, ``root`` and
    ``proof``: per level, the siblings before and after the node as joined text, empty
    where a node has none. Groups come in order of their name as bytes, null first.
    Within a group rows ascend by id, null ids first; rows that share an id ascend by
    hash. An empty table gives no rows.
    """
    leaves = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
                         F.col(leaf_col).alias("hash"), F.col(id_col).alias("id"),
                         F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("group"))
    nodes, size = _numbered(leaves, F.col("group"), [F.col("id"), F.col("hash")])
    within = _proven(nodes.drop("id", "group"), size)
    groups = within.where("at = 0").select(F.col("tree").alias("group"), F.col("root").alias("hash"))
    across = _proven(*_numbered(groups, F.lit(""), [F.col("group")])) \
        .select(F.col("group").alias("tree"), F.col("root").alias("whole"), F.col("path").alias("rest"))
    return within.join(across, "tree").select("row", F.col("root").alias("subroot"), F.col("whole").alias("root"),
                                              F.concat("path", "rest").alias("proof"))


def verified_documents(docs: DataFrame, found_text: str = "text") -> DataFrame:
    """Manifest of documents, and whether the texts in column ``found_text`` still prove it.

    Returns each document's hash, roots and one hash of its proof, the root that follows from
    the text as found, and whether that is the manifest's.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    hashed = docs.select("doc_id", "source", row_hash(*fields, "text").alias("leaf"),
                         row_hash(*fields, found_text).alias("found"))
    checked = manifest(hashed).withColumn("folded_root", folded(F.col("row.found"), F.col("proof")))
    return checked.select("row.doc_id", "row.leaf", "subroot", "root", proof_hash(F.col("proof")).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
