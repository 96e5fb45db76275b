"""Find benchmark items that leaked into documents, word for word or nearly so.

A leak is a stretch of a document as long as an item, in words, whose five-word
shingles are those of the item but for a few. Shingles count as often as they
occur; similarity is the sum of the lesser counts over that of the greater.

Stretches are laid wherever a shingle of an item occurs in a document, in line
with its place in the item: a similar stretch has at least one. Each stretch and
each item has a 64-bit SimHash. Those that differ in at most RADIUS bits agree on
one of RADIUS + 1 blocks of bits, so joining on (length, block) finds every such
pair; the exact similarity then decides. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.llm.rows import ROW, named, without
from ludoscope.llm.shingles import words
from ludoscope.session import stored

SIMILARITY = 0.8
#: At a similarity of 0.8 the SimHashes differ in 10 bits on average and in
#: more than 18 once in a thousand times.
RADIUS = 18

SIMHASH = """
aggregate(sequence(0, 63), 0L, (bits, i) -> bits | if(
  aggregate(shingles, 0, (sum, s) -> sum + if((shiftright(s, i) & 1L) = 1L, 1, -1)) > 0,
  shiftleft(1L, i), 0L))"""

OVERLAP = """
aggregate(array_distinct(shingles), 0, (sum, s) -> sum + least(
  size(filter(shingles, x -> x = s)), size(filter(item_shingles, x -> x = s))))"""


def shingle_hashes(found: Column) -> Column:
    """Hashes of the five-word shingles of an array of words (null if it has fewer)."""
    # The one-element array binds the words, so that they are computed once.
    return F.transform(F.array(found), lambda w: F.when(F.size(w) >= 5, F.transform(
        F.sequence(F.lit(1), F.size(w) - 4),
        lambda i: F.xxhash64(*[F.element_at(w, (i + k).cast("int")) for k in range(5)]))))[0]


def _blocks() -> Column:
    """(block number, bits) of a SimHash for each of RADIUS + 1 blocks."""
    edges = [64 * k // (RADIUS + 1) for k in range(RADIUS + 2)]
    return F.array(*[
        F.struct(F.lit(k).alias("block"),
                 F.shiftrightunsigned("simhash", a).bitwiseAND((1 << (b - a)) - 1).alias("bits"))
        for k, (a, b) in enumerate(zip(edges, edges[1:]))])


def leaks(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY,
          id_col: str = "doc_id", text_col: str = "text",
          item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Items found in documents: the id, item id, start_word, n_words and similarity.

    One row per document and item, for the most similar stretch (the first of
    equals). Words are runs of letters, marks and digits, counted from 0. Null
    texts and items of fewer than five words match nothing; rows with a null id
    can't be named and are left out; rows that repeat an id count as one
    document, rows that repeat an item id as one item. Other columns are not read.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .where("id IS NOT NULL")
    known = stored(
        items.select(F.col(item_id_col).alias("item_id"), words(F.col(item_text_col)).alias("words"))
        .where("item_id IS NOT NULL AND size(words) >= 5")
        .select("item_id", F.size("words").alias("n_words"),
                shingle_hashes(F.col("words")).alias("shingles"))
        .withColumn("simhash", F.expr(SIMHASH)), "items")

    anchors = stored(known.select("n_words", F.posexplode("shingles").alias("place", "shingle"))
                     .distinct(), "anchors")
    starts = named.select("id", F.posexplode(shingle_hashes(words(F.col("text"))))
                          .alias("at", "shingle")) \
        .join(anchors, "shingle") \
        .select("id", (F.col("at") - F.col("place")).alias("start_word"), "n_words").distinct()
    wanted = stored(starts.groupBy("id").agg(
        F.collect_set(F.struct("start_word", "n_words")).alias("stretches")), "stretches")

    stretches = named.join(wanted, "id").select(
        "id", shingle_hashes(words(F.col("text"))).alias("all"), "stretches") \
        .select("id", F.expr("""explode(transform(stretches, s -> struct(
            s.start_word, s.n_words, slice(all, greatest(s.start_word, 0) + 1,
              s.n_words - 4 + least(s.start_word, 0)) AS shingles)))""").alias("s")) \
        .select("id", "s.*").where("size(shingles) > 0") \
        .withColumn("simhash", F.expr(SIMHASH)).distinct()
    stretches = stored(stretches, "simhashes")

    near = stretches.withColumn("key", F.explode(_blocks())).join(
        known.select("item_id", "n_words", F.col("simhash").alias("item_simhash"),
                     F.col("shingles").alias("item_shingles"),
                     F.explode(_blocks()).alias("key")), ["n_words", "key"]) \
        .where(F.bit_count(F.col("simhash").bitwiseXOR(F.col("item_simhash"))) <= RADIUS)
    scored = near.withColumn("both", F.expr(OVERLAP)).select(
        "id", "item_id", "start_word", "n_words",
        (F.col("both") / (F.size("shingles") + F.size("item_shingles") - F.col("both")))
        .alias("similarity"))
    best = scored.where(F.col("similarity") >= similarity).groupBy("id", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("start_word")).alias("early"), "n_words")).alias("b"))
    return best.select(F.col("id").alias(id_col), "item_id",
                       F.greatest(-F.col("b.early"), F.lit(0)).alias("start_word"),
                       "b.n_words", "b.similarity")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                 spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold an item."""
    rows = named(docs)
    return without(rows, leaks(rows, items, id_col=ROW))
