"""Games most like each game, for a 'more like this' list.

Two games are as similar as the share of their genres and platforms that both have.
Games aren't compared in pairs. A game is listed under every subset of its labels, and
each subset keeps only its few best games: those with the fewest labels besides, then the
most ratings. Under the labels that two games share, this order is the order of
similarity, so the best games of all are always among those kept. The work grows with
the number of games, however common a genre is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludoscope.plans import catalog
from ludoscope.session import stored

SHOWN = 10
#: Games with more labels have too many subsets; they are compared label by label.
LONGEST = 12


def _labels(kind: str) -> Column:
    """The names in list ``kind``, marked so that a genre never equals a platform."""
    return F.transform(F.filter(kind, lambda v: v.isNotNull()), lambda v: F.concat(F.lit(f"{kind}:"), v))


def _subsets(labels: str) -> Column:
    """Every non-empty subset of a sorted array, each sorted as well."""
    every = F.aggregate(labels, F.expr("array(cast(array() AS array<string>))"),
                        lambda found, label: F.concat(found, F.transform(
                            found, lambda s: F.array_append(s, label))))
    return F.filter(every, lambda s: F.size(s) > 0)


def _top(rows: DataFrame, key: str, first: list[Column], keep: int) -> DataFrame:
    """The ``keep`` first rows per key, numbered by ``place``; ties by ratings, then id."""
    order = Window.partitionBy(key).orderBy(*first, F.col("ratings_count").desc_nulls_last(), "game_id")
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep)


def _overlaps(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of label lists (labels, other) with the number of labels in common."""
    return left.select("labels", F.explode("labels").alias("label")) \
        .join(right.select(F.col("labels").alias("other"), F.explode("labels").alias("label")).hint("merge"), "label") \
        .groupBy("labels", "other").agg(F.count(F.lit(1)).alias("common"))


def similar_games(games: DataFrame, shown: int = SHOWN, longest: int = LONGEST) -> DataFrame:
    """The ``shown`` most similar other games of each game, ranked.

    ``games`` has game_id, game_name, ratings_count and the lists genres and platforms.
    Ties go to the game with more ratings, then to the smaller id. Games without a genre
    or platform have no row, nor have games that share none with another.
    """
    labels = F.array_sort(F.array_distinct(F.concat(*[
        F.coalesce(_labels(kind), F.array().cast("array<string>")) for kind in ("genres", "platforms")])))
    labelled = stored(games.select("game_id", "game_name", "ratings_count", labels.alias("labels"))
                      .where(F.size("labels") > 0), "labelled-games")
    keep = shown + 1  # a game finds itself too
    best = stored(_top(labelled, "labels", [], keep).drop("place"), "best-per-labels")
    short = F.size("labels") <= longest
    under = best.where(short).select(F.explode(_subsets("labels")).alias("shared"), F.size("labels").alias("others"),
                                     "game_id", "game_name", "ratings_count")
    index = stored(_top(under, "shared", [F.col("others")], keep).drop("place"), "games-by-subset")

    # The planner knows the size of the lists, not that of all their subsets, and would send
    # these through the driver to every executor. So the joins on them ask for a shuffle.
    lists = best.select("labels").distinct()
    near = lists.where(short).select("labels", F.explode(_subsets("labels")).alias("shared")) \
        .join(index.hint("merge"), "shared").withColumn("common", F.size("shared"))
    far = _overlaps(lists.where(~short), lists).unionByName(_overlaps(lists.where(short), lists.where(~short))) \
        .join(best.withColumnRenamed("labels", "other"), "other").withColumn("others", F.size("other"))
    columns = ["labels", "common", "others", "game_id", "game_name", "ratings_count"]
    similarity = F.col("common") / (F.size("labels") + F.col("others") - F.col("common"))
    # A game that was found under several subsets counts with the labels that it really shares.
    # One shuffle by label list serves both the grouping and the ranking.
    found = near.select(*columns).unionByName(far.select(*columns)).repartition("labels") \
        .groupBy("labels", "game_id", "game_name", "ratings_count").agg(F.max(similarity).alias("similarity"))
    ranked = _top(found, "labels", [F.col("similarity").desc()], keep).groupBy("labels").agg(
        F.array_sort(F.collect_list(F.struct("place", "game_id", "game_name", "similarity"))).alias("like"))
    others = F.slice(F.filter("like", lambda g: g["game_id"] != F.col("game_id")), 1, shown)
    return labelled.join(ranked, "labels").select("game_id", F.posexplode(others).alias("at", "like")).select(
        "game_id", (F.col("at") + 1).alias("rank"), F.col("like.game_id").alias("similar_game_id"),
        F.col("like.game_name").alias("similar_game_name"), F.col("like.similarity").alias("similarity"))


def similar_catalog_games(spark: SparkSession, root: str) -> DataFrame:
    """``similar_games`` of the staged catalogue."""
    return similar_games(catalog.stage_catalog(catalog.games_merge(spark, root), carry=("genres", "platforms")))
