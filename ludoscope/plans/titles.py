"""Titles as a business sees them: game families and their catalogue counterpart.

``family_sales`` adds up a game with its sequels and editions. ``title_crosswalk``
settles which one catalogue game a sales title is, so that sales can be enriched
without gaps or doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludoscope.functions import title_key, trim_spaces
from ludoscope.functions.text import loose_title
from ludoscope.operators.pick import ASC, DESC, first_per_key
from ludoscope.operators.shares import money_sum, pct
from ludoscope.plans import catalog, sales
from ludoscope.plans.fuzzy import MAX_DISTANCE, MIN_LENGTH, near_matches
from ludoscope.session import stored

# A subtitle starts at the first of these marks that follows a letter or digit.
SUBTITLE = r'(?s)^([^\p{L}\p{Nd}]*[\p{L}\p{Nd}].*?)(?:[:,("]| - ).*$'
# Trailing words that tell a sequel or an edition from the first game.
SEQUEL_WORDS = r"( ([0-9]+|ii|iii|iv|v|vi|vii|viii|ix|x|deluxe|remastered|edition))+$"
MAX_YEAR_GAP = 1


def title_family(name: Column | str) -> Column:
    """The name a game shares with its sequels and editions ('' when it has none)."""
    stem = F.regexp_replace(name, SUBTITLE, "$1")
    return trim_spaces(F.regexp_replace(loose_title(stem), SEQUEL_WORDS, ""))


def family_sales(stg: DataFrame) -> DataFrame:
    """Distinct titles, total sales and share of all sales per title family."""
    per_family = stg.select("game_name", sales.global_sales(*sales.REGIONS).alias("global_sales")) \
        .groupBy("game_name").agg(money_sum("global_sales").alias("sales")) \
        .groupBy(title_family("game_name").alias("family")) \
        .agg(F.count(F.lit(1)).alias("titles"), money_sum("sales").alias("sales"))
    whole = per_family.agg(money_sum("sales")).scalar()
    return per_family.withColumn("pct", pct(F.col("sales"), whole))


def title_crosswalk(stg_sales: DataFrame, fct_catalog: DataFrame) -> DataFrame:
    """One row per sales title with its catalogue game, or method 'none'.

    Games with an equal title (but for case and edge spaces) come first. Only
    titles without one look for near titles: at most two edits away and released
    at most a year apart. Among the candidates the fewest edits win, then the
    smallest year gap, the most ratings and the smallest id.
    """
    names = stored(stg_sales.groupBy(F.col("game_name").alias("sales_name"))
                   .agg(F.min("release_year").alias("_year")), "sales-titles")
    games = fct_catalog.select(F.col("game_id").alias("catalog_game_id"),
                               F.col("game_name").alias("catalog_name"),
                               F.col("release_year").alias("_released"), "ratings_count")
    picked = ["catalog_game_id", "catalog_name", "method", "distance"]
    gap = F.abs(F.col("_year") - F.col("_released"))

    def best(pairs: DataFrame) -> DataFrame:
        ranked = pairs.select("sales_name", *picked, gap.alias("_gap"), "ratings_count")
        return first_per_key(ranked, {"sales_name": "sales_name"},
                             [("distance", ASC), ("_gap", ASC), ("ratings_count", DESC),
                              ("catalog_game_id", ASC)], [*picked, "_gap", "ratings_count"]) \
            .select("sales_name", *picked)

    exact = stored(best(
        names.withColumn("_title", title_key("sales_name"))
        .join(games.withColumn("_title", title_key("catalog_name")), "_title")
        .withColumn("method", F.lit("exact")).withColumn("distance", F.lit(0))), "exact-titles")

    left = names.join(exact, "sales_name", "left_anti").withColumn("l", loose_title("sales_name")) \
        .where((F.length("l") >= MIN_LENGTH) & F.col("_year").isNotNull())
    right = games.withColumn("r", loose_title("catalog_name")) \
        .where((F.length("r") >= MIN_LENGTH) & F.col("_released").isNotNull())
    texts = left.select(F.col("l").alias("s")).distinct()
    others = right.select(F.col("r").alias("s")).distinct()
    links = near_matches(texts, others, MAX_DISTANCE).select("l", "r", "distance") \
        .unionByName(texts.join(others, "s")
                     .select(F.col("s").alias("l"), F.col("s").alias("r"), F.lit(0).alias("distance")))
    near = best(left.join(links, "l").join(right, "r").where(gap <= MAX_YEAR_GAP)
                .withColumn("method", F.lit("near")))
    return names.select("sales_name").join(exact.unionByName(near), "sales_name", "left") \
        .select("sales_name", "catalog_game_id", "catalog_name",
                F.coalesce("method", F.lit("none")).alias("method"),
                F.col("distance").cast("int").alias("distance"))


def sequel_changes(stg: DataFrame) -> DataFrame:
    """Sales of each instalment of a title family against the instalment before it.

    All titles of a family that first came out in the same year are one instalment; names
    that differ only in case are one title. Sales are null where no row has any.
    """
    titles = stg.select(F.lower("game_name").alias("title"), "release_year",
                        sales.global_sales(*sales.REGIONS).cast("decimal(20,6)").alias("sales")) \
        .groupBy("title").agg(F.min("release_year").alias("release_year"), F.sum("sales").alias("sales"))
    instalments = titles.where("release_year IS NOT NULL").withColumn("family", title_family("title")) \
        .where("family != ''").groupBy("family", "release_year") \
        .agg(F.count(F.lit(1)).alias("titles"), F.round(F.sum("sales"), 2).cast("double").alias("sales"))
    before = Window.partitionBy("family").orderBy("release_year")
    return instalments.withColumns({"previous_year": F.lag("release_year").over(before),
                                    "previous_sales": F.lag("sales").over(before)}) \
        .where("previous_year IS NOT NULL").withColumn("change_pct", F.when(
            F.col("previous_sales") != 0, 100 * (F.col("sales") - F.col("previous_sales")) / F.col("previous_sales")))


# ---- query entry points over a folder of raw tables -------------------------

def sales_title_cluster_share(spark: SparkSession, root: str) -> DataFrame:
    """Family shares over both sales deliveries, staged together."""
    return family_sales(sales.stg_all_sales(spark, root))


def title_crosswalk_query(spark: SparkSession, root: str) -> DataFrame:
    return title_crosswalk(sales.stg_sales(spark, root), catalog.fct_catalog(spark, root))


def sequel_sales_change(spark: SparkSession, root: str) -> DataFrame:
    """Instalments over both sales deliveries, staged together."""
    return sequel_changes(sales.stg_all_sales(spark, root))
