"""Cross-source matching: sales rows to catalogue games by normalised title.

The two sources share no key, so the match is an equi-join on the title
trimmed of spaces and lower-cased. Both sides shuffle once on that key;
adaptive execution splits a hot title's partition when one title is
heavily skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.functions import title_key
from ludoscope.operators.pick import ASC, DESC, first_per_key
from ludoscope.operators.shares import money_sum
from ludoscope.plans import catalog, sales

LAST_SALES_YEAR = 2016  # the sales snapshot's data ends with this year

ENRICHED_COLUMNS = [
    "game_platform_id", "game_id", "game_name", "platform_code",
    "platform_name", "manufacturer", "release_year", "esrb_rating", "genre_id",
    "publisher_id", "developer", "na_sales", "eu_sales", "jp_sales",
    "other_sales", "global_sales", "metacritic_score", "user_rating",
    "ratings_count", "average_playtime_hours",
]


def title_pairs(fct_sales: DataFrame, fct_catalog: DataFrame,
                sales_cols: list[str], catalog_cols: dict[str, str]) -> DataFrame:
    """Every (sales row, catalogue game) pair with equal normalised titles.

    ``catalog_cols`` maps catalogue column -> output name. A title held by
    several catalogue games yields one pair per game. Facts saved in equal
    buckets of their normalised ``title`` are joined without a shuffle.
    """
    def title(fact: DataFrame) -> Column:
        return (F.col("title") if "title" in fact.columns else title_key("game_name")).alias("_title")
    left = fct_sales.select(*sales_cols, title(fct_sales))
    right = fct_catalog.select(title(fct_catalog),
                               *[F.col(c).alias(a) for c, a in catalog_cols.items()])
    return left.join(right, "_title", "inner").drop("_title")


def enrich(fct_sales: DataFrame, fct_catalog: DataFrame,
           max_year: int = LAST_SALES_YEAR) -> DataFrame:
    """Sales rows up to ``max_year`` with the matching games' scores and playtime."""
    recent = fct_sales.where(F.col("release_year") <= max_year)
    sales_cols = ENRICHED_COLUMNS[:16]
    pairs = title_pairs(recent, fct_catalog, sales_cols, {
        "metacritic_score": "metacritic_score", "user_rating": "user_rating",
        "ratings_count": "ratings_count",
        "average_playtime_hours": "average_playtime_hours"})
    return pairs.select(*ENRICHED_COLUMNS)


def one_game_per_title(fct_catalog: DataFrame) -> DataFrame:
    """One catalogue game per normalised title: most ratings, then smallest id."""
    cols = catalog.FCT_CATALOG_COLUMNS
    picked = first_per_key(fct_catalog, {"_title": title_key("game_name")},
                           [("ratings_count", DESC), ("game_id", ASC)], cols)
    return picked.select(*cols)


def release_year_conflicts(fct_sales: DataFrame, fct_catalog: DataFrame,
                           max_year: int = LAST_SALES_YEAR) -> DataFrame:
    """Title matches whose sales and catalogue release years differ."""
    recent = fct_sales.where(F.col("release_year") <= max_year)
    pairs = title_pairs(recent, fct_catalog, ["game_platform_id", "release_year"],
                        {"game_id": "catalog_game_id", "release_year": "catalog_year"})
    return pairs.where(F.col("catalog_year").isNotNull()
                       & (F.col("catalog_year") != F.col("release_year"))) \
        .select("game_platform_id", "catalog_game_id",
                F.col("release_year").alias("sales_year"), "catalog_year",
                (F.col("catalog_year") - F.col("release_year")).alias("gap"))


def _with_match_flag(fct_sales: DataFrame, fct_catalog: DataFrame) -> DataFrame:
    """Sales rows flagged by whether any catalogue game shares their title.

    A left semi-style lookup against the distinct catalogue titles, so a
    title held by many games still counts a sales row once.
    """
    titles = fct_catalog.select(title_key("game_name").alias("_title")).distinct() \
        .withColumn("_matched", F.lit(True))
    return fct_sales.withColumn("_title", title_key("game_name")) \
        .join(titles, "_title", "left") \
        .withColumn("matched", F.coalesce("_matched", F.lit(False)))


def match_coverage(fct_sales: DataFrame, fct_catalog: DataFrame) -> DataFrame:
    """Per release year: sales rows and sales, and how much the title match covers."""
    flagged = _with_match_flag(fct_sales, fct_catalog)
    return flagged.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("matched"), 1)).alias("matched_rows"),
        money_sum("global_sales").alias("global_sales"),
        money_sum(F.when(F.col("matched"), F.col("global_sales"))).alias("matched_sales"),
    )


def unmatched_titles(fct_sales: DataFrame, fct_catalog: DataFrame) -> DataFrame:
    """Sales titles none of whose rows match a catalogue game, with their sales."""
    flagged = _with_match_flag(fct_sales, fct_catalog)
    per_title = flagged.groupBy("game_name").agg(
        F.count(F.lit(1)).alias("rows"),
        money_sum("global_sales").alias("global_sales"),
        F.max(F.col("matched").cast("int")).alias("_any"))
    return per_title.where(F.col("_any") == 0).select("game_name", "rows", "global_sales")


# ---- query entry points over a folder of raw tables -------------------------

def fct_enriched(spark: SparkSession, root: str) -> DataFrame:
    return enrich(sales.fct_sales(spark, root), catalog.fct_catalog(spark, root))


def catalog_name_dedup(spark: SparkSession, root: str) -> DataFrame:
    return one_game_per_title(catalog.fct_catalog(spark, root))


def release_year_conflicts_query(spark: SparkSession, root: str) -> DataFrame:
    return release_year_conflicts(sales.fct_sales(spark, root),
                                  catalog.fct_catalog(spark, root))


def match_coverage_query(spark: SparkSession, root: str) -> DataFrame:
    return match_coverage(sales.fct_sales(spark, root), catalog.fct_catalog(spark, root))


def unmatched_sales_titles(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_titles(sales.fct_sales(spark, root), catalog.fct_catalog(spark, root))
