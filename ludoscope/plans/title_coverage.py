"""How well each platform's sales rows find their games in the catalogue.

Both facts are saved in buckets of the normalised title, which is shuffled once per
fact; the matches that follow read the buckets side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.functions import title_key
from ludoscope.operators.shares import money_sum
from ludoscope.plans import catalog, sales
from ludoscope.sinks.buckets import BUCKETS, save_in_buckets


def facts_by_title(fct_sales: DataFrame, fct_catalog: DataFrame, buckets: int = BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Both facts saved with their normalised ``title``, in equal buckets of it.

    The sales fact has one row per title and platform, so no title outgrows its bucket.
    """
    return tuple(save_in_buckets(fact.withColumn("title", title_key("game_name")), name, "title", buckets)
                 for fact, name in ((fct_sales, "sales_by_title"), (fct_catalog, "catalog_by_title")))


def platform_title_coverage(sold: DataFrame, games: DataFrame) -> DataFrame:
    """Per platform: sales rows and sales, those with a catalogue game, and year conflicts.

    Takes the facts as ``facts_by_title`` saves them. ``year_conflicts`` counts pairs of a
    sales row and a game of its title whose release years are known and differ.
    """
    def count(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("platform_code").agg(F.count(F.lit(1)).alias(name), money_sum("global_sales")
                                                 .alias(f"{name}_sales"))

    matched = count(sold.join(games, "title", "left_semi"), "matched")
    years = games.select("title", F.col("release_year").alias("catalog_year"))
    conflicts = sold.join(years, "title").where(F.col("release_year") != F.col("catalog_year")) \
        .groupBy("platform_code").agg(F.count(F.lit(1)).alias("year_conflicts"))
    return count(sold, "rows").join(matched, "platform_code", "left").join(conflicts, "platform_code", "left") \
        .select("platform_code", F.col("rows").alias("sales_rows"), F.coalesce("matched", F.lit(0)).alias("matched_rows"),
                F.coalesce("year_conflicts", F.lit(0)).alias("year_conflicts"),
                F.col("rows_sales").alias("sales"),
                F.coalesce("matched_sales", F.lit(0.0)).alias("matched_sales"))


def title_coverage_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """``platform_title_coverage`` of the sales and catalogue facts."""
    return platform_title_coverage(*facts_by_title(sales.fct_sales(spark, root), catalog.fct_catalog(spark, root)))
