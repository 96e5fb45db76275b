"""Approximate answers with stated error bounds, and stratified samples.

Sketches keep one small, mergeable summary per group, so a platform that
holds a third of all rows costs the same as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.plans import reports, sales

# HyperLogLog++ relative standard deviation; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy, far inside 1%.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_titles(fct: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct titles per platform (HyperLogLog++)."""
    return fct.groupBy("platform_code").agg(
        F.approx_count_distinct("game_name", rsd).cast("bigint").alias("distinct_titles"))


def approx_sales_quantiles(fct: DataFrame, dim_genre: DataFrame | None = None,
                           accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of per-row global sales by genre."""
    valued = fct.where(F.col("global_sales").isNotNull())
    named = reports._grouped(valued, dim_genre, "genre_id", "genre_name", [],
                             F.count(F.lit(1)).alias("n"),
                             F.percentile_approx("global_sales", list(QUANTILES), accuracy).alias("_q"))
    return named.select("genre_name", "n", F.col("_q")[0].alias("p50"),
                        F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def stratified_sample(fct: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Rows drawn independently with probability ``fraction`` in every platform.

    Each row's draw is a hash of its key and the seed, so the sample is the
    same for the same seed and input under any partitioning, and every
    platform gets the same expected fraction.
    """
    h = F.xxhash64(F.lit(seed), F.col("game_name"), F.col("platform_code"))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return fct.where(u < fraction)


# ---- query entry points over a folder of raw tables -------------------------

def approx_distinct_titles_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_titles(sales.fct_sales(spark, root))


def approx_sales_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    m = reports.SalesMarts(spark, root)
    return approx_sales_quantiles(m.fct)


def sample_sales_by_platform(spark: SparkSession, root: str, fraction: float = 0.01,
                             seed: int = 42) -> DataFrame:
    return stratified_sample(sales.fct_sales(spark, root), fraction, seed)
