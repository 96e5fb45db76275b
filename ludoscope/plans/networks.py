"""Networks in the sales data: studio groups and platform centrality.

``studio_components`` links publishers and developers that released a game
together. ``platform_title_rank`` ranks platforms by PageRank in the graph
whose edge weight is the number of titles two platforms share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludoscope.operators.graph import connected_components
from ludoscope.plans import sales
from ludoscope.session import checkpoint_root, stored

DAMPING = 0.85
#: Ranks are settled when no score moves by more than this.
TOLERANCE = 1e-10
STEPS_PER_JOB = 4


def studio_components(stg: DataFrame) -> DataFrame:
    """Each publisher or developer with its network's smallest name and size."""
    checkpoint_root(stg.sparkSession)
    # Distinct (publisher, developer) pairs, computed once and checkpointed:
    # both the node and the edge lists come from them.
    pairs = stg.select("publisher", "developer").distinct().checkpoint()
    pub = F.col("publisher")
    dev = F.col("developer")
    nodes = pairs.select(pub.alias("node")).unionByName(pairs.select(dev.alias("node"))) \
        .where(F.col("node") != "").distinct()
    edges = pairs.where((pub != "") & (dev != "")).select(pub.alias("src"), dev.alias("dst"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("studio"), "component", "size")


def shared_titles(fct: DataFrame) -> DataFrame:
    """Pairs of platforms (src, dst) with the number of titles that both have.

    A title has at most one entry per platform, and pairs are counted before they are shuffled.
    """
    platforms = fct.groupBy("game_name").agg(F.collect_set("platform_code").alias("codes"))
    return platforms.select(F.explode("codes").alias("src"), "codes") \
        .select("src", F.explode("codes").alias("dst")).where(F.col("src") != F.col("dst")) \
        .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank of every ``node`` over symmetric weighted edges (src, dst, weight).

    A node without edges spreads its score over all nodes. As that only scales the
    scores of the others, it is left out of the steps and made up for when the scores are
    brought to a sum of one. Only the greatest change of a step reaches the driver.
    """
    out = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    links = stored(edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("share")),
                   "rank-links")
    # Linked nodes start with the sum that they keep, so the steps only even it out.
    ranks = stored(nodes.join(out.select(F.col("src").alias("node")), "node", "left_semi")
                   .withColumn("score", F.lit(1 / (1 - damping)))
                   .unionByName(nodes.join(out.select(F.col("src").alias("node")), "node", "left_anti")
                                .withColumn("score", F.lit(1.0))), "ranks")
    moved = 1.0
    while moved > TOLERANCE:
        after = ranks.withColumn("before", F.col("score"))
        for _ in range(STEPS_PER_JOB):
            given = links.join(after.select(F.col("node").alias("src"), "score"), "src") \
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("share") * F.col("score")).alias("given"))
            after = after.join(given, "node", "left").select(
                "node", (1 + damping * F.coalesce("given", F.lit(0.0))).alias("score"), "before")
        after = stored(after, "ranks")
        moved = after.agg(F.max(F.abs(F.col("score") / F.col("before") - 1))).first()[0] or 0.0
        ranks = after.drop("before")
    total = ranks.agg(F.sum("score").alias("total"))
    return ranks.join(F.broadcast(total)).select("node", (F.col("score") / F.col("total")).alias("score"))


def platform_title_rank(fct: DataFrame) -> DataFrame:
    """Platforms ranked by PageRank over shared titles; ties in the order of their codes."""
    on = stored(fct.select("game_name", "platform_code").distinct(), "titles-by-platform")
    scores = pagerank(on.select(F.col("platform_code").alias("node")).distinct(), shared_titles(on))
    # One row per platform is left, so one task can number them.
    return scores.select(F.col("node").alias("platform_code"), "score", F.row_number().over(
        Window.orderBy(F.round("score", 10).desc(), "node")).alias("rank"))


# ---- query entry points over a folder of raw tables -------------------------

def studio_components_query(spark: SparkSession, root: str) -> DataFrame:
    return studio_components(sales.stg_sales(spark, root))


def platform_title_rank_query(spark: SparkSession, root: str) -> DataFrame:
    return platform_title_rank(sales.fct_sales(spark, root))
