"""Graph operators over edge DataFrames: connected components.

Components are found by min-label propagation with pointer jumping: each
round every node takes the smallest label among itself and its neighbours,
then the label that label had in the round before. A round is two joins and
one aggregation (combined map-side) and ends as a table in the shared folder,
so plans stay short and a lost executor costs part of one round at most.
Nothing is cached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoscope.session import stored


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with component = the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``
    (undirected). Rounds run until no label changes.
    """
    both = stored(edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst")).distinct(), "edges")
    # The first round needs no join: the offers are the neighbours themselves.
    offered = both.groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("offer"))
    labels = nodes.select("node", F.col("node").alias("label")).distinct()
    while True:
        spread = labels.join(offered, "node", "left").select(
            "node", F.least("label", "offer").alias("label"),
            F.coalesce(F.col("offer") < F.col("label"), F.lit(False)).alias("changed"))
        labels = stored(spread, "labels")
        if labels.where("changed").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        hop = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        jumped = labels.join(hop, "label", "left").select(
            "node", F.least("label", "next").alias("label"))
        labels = stored(jumped, "labels")
        offered = both.join(labels.withColumnRenamed("node", "src"), "src") \
            .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("offer"))
