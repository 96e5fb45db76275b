"""Analyses over the sales marts: totals, rankings, shares and trends.

Every report aggregates first and joins dimension names afterwards, so the
joins and windows run over a handful of aggregated rows, never over the
fact itself. Sums of sales are added as decimals: the result does not
depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludoscope.functions import surrogate_key
from ludoscope.operators.pick import ASC, DESC, first_per_key
from ludoscope.operators.shares import money_sum, pct
from ludoscope.plans import catalog, sales
from ludoscope.sources import tables

REGION_COLUMNS = {"NA": "na_sales", "EU": "eu_sales", "JP": "jp_sales",
                  "OTHER": "other_sales"}

# Genres the dashboard groups as niche.
NICHE_GENRES = ("Puzzle", "Adventure", "Strategy")



class SalesMarts:
    """The staged sales, its dimensions and the fact, built from one scan.

    ``fct`` carries the genre and publisher names its keys resolve to, so
    the analyses below group by name directly and the staging is computed
    once per query instead of once for the fact and again per dimension.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.stg = sales.stg_sales(spark, root)
        self.seed = tables.platform_lookup(spark, root)
        self.fct = sales.fact_sales(self.stg, self.seed, with_names=True)

    @property
    def dim_genre(self) -> DataFrame:
        return sales.dim_genre(self.stg)

    @property
    def dim_publisher(self) -> DataFrame:
        return sales.dim_publisher(self.stg)


def _grouped(fct: DataFrame, dim: DataFrame | None, key: str, name: str,
             by: Sequence[str], *aggs) -> DataFrame:
    """Aggregate ``fct`` by ``by`` and a dimension, named (null key -> null name).

    When the fact carries the dimension's name column it is grouped on
    directly; otherwise the aggregate is grouped by key and the names are
    joined to the (small) aggregated result.
    """
    if name in fct.columns:
        return fct.groupBy(*by, name).agg(*aggs)
    return fct.groupBy(*by, key).agg(*aggs).join(dim, key, "left").drop(key)


def _share_of_whole(df: DataFrame, part: str = "sales", over: Sequence[str] = ()) -> DataFrame:
    """Add pct = 100 x part / sum(part) over the rows of the same ``over`` group."""
    w = Window.partitionBy(*over)
    return df.withColumn("pct", pct(F.col(part), F.sum(part).over(w)))


def _unpivot_regions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per region from the four region sums of ``df``."""
    return df.unpivot(list(keys), list(REGION_COLUMNS.values()), "column", "sales") \
        .withColumn("region", F.create_map(*[x for r, c in REGION_COLUMNS.items()
                                             for x in (F.lit(c), F.lit(r))])[F.col("column")]) \
        .drop("column")


def total_sales(fct: DataFrame) -> DataFrame:
    """Rows of the fact and their total sales (no year filter)."""
    return fct.agg(F.count(F.lit(1)).alias("rows"),
                   money_sum("global_sales").alias("total_sales"))


def top_games(fct: DataFrame, k: int = 10) -> DataFrame:
    """The k titles with the greatest sales summed across platforms."""
    per_title = fct.groupBy("game_name").agg(money_sum("global_sales").alias("global_sales"))
    top = per_title.orderBy(F.col("global_sales").desc_nulls_last(),
                            F.col("game_name").asc()).limit(k)
    w = Window.orderBy(F.col("global_sales").desc_nulls_last(), F.col("game_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "game_name", "global_sales")


def genre_share(fct: DataFrame, dim_genre: DataFrame | None = None) -> DataFrame:
    """Sales and share per genre; rows without a genre form a null-named group."""
    named = _grouped(fct, dim_genre, "genre_id", "genre_name", [],
                     money_sum("global_sales").alias("sales"))
    return _share_of_whole(named).select("genre_name", "sales", "pct")


def niche_share(fct: DataFrame, genres: Sequence[str] = NICHE_GENRES) -> DataFrame:
    """Combined sales share of a set of genres (matched exactly by name).

    A genre's dimension key is the MD5 of its name, so the set is matched
    on keys without joining the dimension.
    """
    ids = [surrogate_key(F.lit(g)) for g in genres]
    in_set = F.col("genre_id").isin(*ids) if ids else F.lit(False)
    totals = fct.agg(money_sum(F.when(in_set, F.col("global_sales"))).alias("niche_sales"),
                     money_sum("global_sales").alias("total_sales"))
    return totals.select("niche_sales", "total_sales",
                         pct(F.col("niche_sales"), F.col("total_sales")).alias("pct"))


def manufacturer_sales(fct: DataFrame) -> DataFrame:
    """Rows, sales and share per console maker; unmapped platforms under null."""
    per = fct.groupBy("manufacturer").agg(F.count(F.lit(1)).alias("rows"),
                                          money_sum("global_sales").alias("sales"))
    return _share_of_whole(per).select("manufacturer", "rows", "sales", "pct")


def region_sales(fct: DataFrame) -> DataFrame:
    """Sales and share of the NA, EU, JP and other regions."""
    sums = fct.agg(*[money_sum(c).alias(c) for c in REGION_COLUMNS.values()])
    return _share_of_whole(_unpivot_regions(sums, [])).select("region", "sales", "pct")


def genre_trends(fct: DataFrame, dim_genre: DataFrame | None = None) -> DataFrame:
    """Sales per genre and release year with its share of the year's sales."""
    named = _grouped(fct, dim_genre, "genre_id", "genre_name", ["release_year"],
                     money_sum("global_sales").alias("sales"))
    return _share_of_whole(named, over=["release_year"]) \
        .select("release_year", "genre_name", "sales", "pct")


def platform_dominance(fct: DataFrame) -> DataFrame:
    """Each platform's sales, share and rank within its release year."""
    per = fct.groupBy("release_year", "platform_code") \
        .agg(money_sum("global_sales").alias("sales"))
    shared = _share_of_whole(per, over=["release_year"])
    w = Window.partitionBy("release_year").orderBy(F.col("sales").desc_nulls_last())
    return shared.select("release_year", "platform_code", "sales", "pct",
                         F.rank().over(w).cast("int").alias("rank"))


SCORES = ["metacritic_score", "user_rating", "ratings_count", "average_playtime_hours"]


def score_sales_corr(enriched: DataFrame) -> DataFrame:
    """Pearson r of each catalogue score with global sales over complete pairs.

    r is null when fewer than two pairs or either variance is zero.
    """
    y = F.col("global_sales")
    aggs = []
    for s in SCORES:
        x = F.col(s).cast("double")
        aggs += [F.regr_count(y, x).alias(f"{s}__n"),
                 F.try_divide(F.regr_sxy(y, x),
                              F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))).alias(f"{s}__r")]
    row = enriched.agg(*aggs)
    stacked = F.stack(F.lit(len(SCORES)),
                      *[x for s in SCORES for x in (F.lit(s), F.col(f"{s}__n"), F.col(f"{s}__r"))])
    return row.select(stacked.alias("score", "n", "r")) \
        .select("score", F.col("n").cast("bigint"),
                F.when(F.col("n") >= 2, F.col("r")).alias("r"))


SCORE_BAND_WIDTH = 10  # press-score points per band


def score_band_sales(enriched: DataFrame) -> DataFrame:
    """Sales by press-score band of the matched catalogue game.

    Bands are 10 points wide (``0-9`` ... ``90-100``), with a null band for
    games without a press score.
    Shows how sales rise with critical reception at game and platform grain.
    """
    score = F.col("metacritic_score")
    low = F.when(score.isNotNull(), F.least(
        F.floor(score / SCORE_BAND_WIDTH) * SCORE_BAND_WIDTH, F.lit(90)).cast("int"))
    high = F.when(low == 90, F.lit(100)).otherwise(low + SCORE_BAND_WIDTH - 1)
    band = F.when(score.isNotNull(), F.concat_ws("-", low.cast("string"), high.cast("string")))
    per = enriched.groupBy(band.alias("score_band"), low.alias("band_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        money_sum("global_sales").alias("sales"),
        F.avg("global_sales").alias("avg_sales"))
    return per.select("score_band", "band_start", "rows", "sales", "avg_sales")


def regional_preferences(fct: DataFrame, dim_genre: DataFrame | None = None) -> DataFrame:
    """Each genre's share of sales within each region."""
    per = _grouped(fct, dim_genre, "genre_id", "genre_name", [],
                   *[money_sum(c).alias(c) for c in REGION_COLUMNS.values()])
    named = _unpivot_regions(per, ["genre_name"])
    return _share_of_whole(named, over=["region"]).select("region", "genre_name", "sales", "pct")


def publisher_ranking_by_year(fct: DataFrame, dim_publisher: DataFrame | None = None,
                              k: int = 5) -> DataFrame:
    """The k best-selling publishers of each release year."""
    rows = fct.where(F.col("release_year").isNotNull() & F.col("publisher_id").isNotNull())
    named = _grouped(rows, dim_publisher, "publisher_id", "publisher_name", ["release_year"],
                     money_sum("global_sales").alias("sales"))
    w = Window.partitionBy("release_year").orderBy(F.col("sales").desc_nulls_last(),
                                                   F.col("publisher_name").asc())
    ranked = named.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("release_year", "rank", "publisher_name", "sales")


def platform_lifecycle(fct: DataFrame) -> DataFrame:
    """First, last and peak year, total sales and distinct titles per platform."""
    yearly = fct.where(F.col("release_year").isNotNull()) \
        .groupBy("platform_code", "release_year").agg(money_sum("global_sales").alias("year_sales"))
    peak = first_per_key(yearly.where(F.col("year_sales").isNotNull()),
                         {"platform_code": "platform_code"},
                         [("year_sales", DESC), ("release_year", ASC)],
                         ["release_year", "year_sales"]) \
        .select("platform_code", F.col("release_year").alias("peak_year"),
                F.col("year_sales").alias("peak_sales"))
    overall = fct.groupBy("platform_code").agg(
        F.min("release_year").alias("first_year"), F.max("release_year").alias("last_year"),
        money_sum("global_sales").alias("total_sales"),
        F.count_distinct("game_name").alias("titles"))
    return overall.join(peak, "platform_code", "left").select(
        "platform_code", "first_year", "last_year", "peak_year", "peak_sales",
        "total_sales", "titles")


def cross_platform_titles(fct: DataFrame) -> DataFrame:
    """Titles on two or more platforms: platform count, total and best platform."""
    per = fct.groupBy("game_name").agg(F.count_distinct("platform_code").alias("platforms"),
                                       money_sum("global_sales").alias("total_sales"))
    multi = per.where(F.col("platforms") >= 2)
    best = first_per_key(fct, {"game_name": "game_name"},
                         [("global_sales", DESC), ("platform_code", ASC)], ["platform_code"])
    return multi.join(best, "game_name", "inner").select(
        "game_name", "platforms", "total_sales",
        F.col("platform_code").alias("best_platform"))


def esrb_rating_sales(fct: DataFrame) -> DataFrame:
    """Rows, sales and share per age rating; empty ratings count as null."""
    rating = F.when(F.col("esrb_rating") != "", F.col("esrb_rating"))
    per = fct.groupBy(rating.alias("esrb_rating")).agg(
        F.count(F.lit(1)).alias("rows"), money_sum("global_sales").alias("sales"))
    return _share_of_whole(per).select("esrb_rating", "rows", "sales", "pct")


def manufacturer_region_share(fct: DataFrame) -> DataFrame:
    """Each console maker's share of sales within each region."""
    per = fct.groupBy("manufacturer").agg(*[money_sum(c).alias(c) for c in REGION_COLUMNS.values()])
    long = _unpivot_regions(per, ["manufacturer"])
    return _share_of_whole(long, over=["region"]).select("region", "manufacturer", "sales", "pct")


def publisher_platform_affinity(fct: DataFrame) -> DataFrame:
    """Each publisher's sales per console maker, and their share of all its sales."""
    per = fct.where(F.col("publisher_id").isNotNull()).groupBy("publisher_name", "manufacturer") \
        .agg(money_sum("global_sales").alias("sales"))
    return _share_of_whole(per, over=["publisher_name"]) \
        .select("publisher_name", "manufacturer", "sales", "pct")


CUBE = ["release_year", "genre_name", "manufacturer"]


def sales_cube(fct: DataFrame) -> DataFrame:
    """Sales by year, genre, maker and region with all subtotals.

    ``dims`` names the dimensions of a row, so a null value is told from a
    dimension summed over. Regions are columns of the fact: the cube covers the
    other dimensions, on pre-aggregated rows, and each of its cells then gives
    one row per region and one for all regions, in which a fact row counts once.
    """
    regions = list(REGION_COLUMNS.values())
    cells = fct.groupBy(*CUBE).agg(F.count(F.lit(1)).alias("rows"), *[money_sum(c).alias(c) for c in regions])
    cube = cells.cube(*CUBE).agg(
        F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in CUBE]).alias("dims"),
        F.sum("rows").alias("rows"), *[money_sum(c).alias(c) for c in regions])
    by_region = _unpivot_regions(cube, ["dims", *CUBE, "rows"]) \
        .withColumn("dims", F.when(F.col("dims") == "", "region").otherwise(
            F.concat("dims", F.lit(",region"))))
    some = F.coalesce(*regions).isNotNull()
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in regions), F.lit(0.0))
    overall = cube.select("dims", *CUBE, "rows", F.when(some, F.round(total, 2)).alias("sales"),
                          F.lit(None).cast("string").alias("region"))
    return by_region.unionByName(overall) \
        .select("dims", *CUBE, "region", "rows", F.col("sales").cast("double").alias("sales"))


def publisher_genre_concentration(fct: DataFrame, dim_genre: DataFrame | None = None,
                                  dim_publisher: DataFrame | None = None) -> DataFrame:
    """Herfindahl index of publishers' sales within each genre, and the leader."""
    rows = fct.where(F.col("genre_id").isNotNull() & F.col("publisher_id").isNotNull()
                     & F.col("global_sales").isNotNull())
    if "genre_name" not in rows.columns:
        rows = rows.join(dim_genre, "genre_id").join(dim_publisher, "publisher_id")
    per = rows.groupBy("genre_name", "publisher_name").agg(money_sum("global_sales").alias("sales"))
    w = Window.partitionBy("genre_name")
    shares = per.withColumn("share", pct(F.col("sales"), F.sum("sales").over(w)))
    summary = shares.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("publishers"),
        F.sum(F.col("share") * F.col("share")).alias("hhi"))
    top = first_per_key(shares, {"genre_name": "genre_name"},
                        [("sales", DESC), ("publisher_name", ASC)], ["publisher_name", "share"])
    return summary.join(top, "genre_name").select(
        "genre_name", "publishers", "hhi",
        F.col("publisher_name").alias("top_publisher"), F.col("share").alias("top_share"))


def publisher_yoy_growth(fct: DataFrame, dim_publisher: DataFrame | None = None) -> DataFrame:
    """Each publisher's sales per year against the year before."""
    rows = fct.where(F.col("release_year").isNotNull() & F.col("publisher_id").isNotNull())
    per = _grouped(rows, dim_publisher, "publisher_id", "publisher_name", ["release_year"],
                   money_sum("global_sales").alias("sales"))
    prev = per.select("publisher_name", (F.col("release_year") + 1).alias("release_year"),
                      F.col("sales").alias("prev_sales"))
    joined = per.join(prev, ["publisher_name", "release_year"], "left")
    growth = F.when(F.col("prev_sales") != 0,
                    (F.col("sales") - F.col("prev_sales")) * 100.0 / F.col("prev_sales"))
    return joined.select("publisher_name", "release_year", "sales", "prev_sales",
                         growth.alias("growth_pct"))


def platform_rolling_sales(fct: DataFrame) -> DataFrame:
    """Sales per platform and year, and over that year and the two before."""
    per = fct.where(F.col("release_year").isNotNull()) \
        .groupBy("platform_code", "release_year") \
        .agg(F.coalesce(money_sum("global_sales"), F.lit(0.0)).alias("sales"))
    w = Window.partitionBy("platform_code").orderBy("release_year").rangeBetween(-2, 0)
    rolling = F.sum(F.col("sales").cast("decimal(20,6)")).over(w).cast("double")
    return per.select("platform_code", "release_year", "sales", rolling.alias("rolling_3y"))


def score_gap_by_genre(fct: DataFrame, dim_genre: DataFrame | None = None) -> DataFrame:
    """Mean press score against mean user score (scaled to 100) per genre."""
    both = F.col("critic_score").isNotNull() & F.col("user_score").isNotNull()
    per = _grouped(fct.where(F.col("genre_id").isNotNull()), dim_genre, "genre_id", "genre_name", [],
                   F.count(F.when(both, 1)).alias("rated"),
                   F.avg(F.when(both, F.col("critic_score"))).alias("avg_critic"),
                   F.avg(F.when(both, F.col("user_score") * 10.0)).alias("avg_user"))
    return per.select(
        "genre_name", "rated", "avg_critic", "avg_user",
        (F.col("avg_critic") - F.col("avg_user")).alias("gap"))


def genre_playtime_stats(stg_catalog: DataFrame, children: DataFrame) -> DataFrame:
    """Playtime and scores of catalogue games per catalogue genre."""
    genres = children.where((F.col("list_name") == "genres") & F.col("value").isNotNull()) \
        .select(surrogate_key(F.col("parent_id").cast("string")).alias("game_id"),
                F.col("value").alias("genre")).distinct()
    joined = genres.join(stg_catalog, "game_id", "inner")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("average_playtime_hours").alias("avg_playtime"),
        F.max("average_playtime_hours").alias("max_playtime"),
        F.avg("metacritic_score").alias("avg_metacritic"),
        F.avg("user_rating").alias("avg_rating"))


# ---- query entry points over a folder of raw tables -------------------------

def report_total_sales(spark: SparkSession, root: str) -> DataFrame:
    return total_sales(sales.fct_sales(spark, root))


def report_top_games(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return top_games(sales.fct_sales(spark, root), k)


def report_genre_share(spark: SparkSession, root: str) -> DataFrame:
    m = SalesMarts(spark, root)
    return genre_share(m.fct)


def report_niche_share(spark: SparkSession, root: str,
                       genres: Sequence[str] = NICHE_GENRES) -> DataFrame:
    return niche_share(sales.fct_sales(spark, root), genres)


def report_manufacturer_sales(spark: SparkSession, root: str) -> DataFrame:
    return manufacturer_sales(sales.fct_sales(spark, root))


def report_region_sales(spark: SparkSession, root: str) -> DataFrame:
    return region_sales(sales.fct_sales(spark, root))


def report_genre_trends(spark: SparkSession, root: str) -> DataFrame:
    m = SalesMarts(spark, root)
    return genre_trends(m.fct)


def report_platform_dominance(spark: SparkSession, root: str) -> DataFrame:
    return platform_dominance(sales.fct_sales(spark, root))


def report_score_sales_corr(spark: SparkSession, root: str) -> DataFrame:
    from ludoscope.plans import matching
    return score_sales_corr(matching.fct_enriched(spark, root))


def score_band_sales_query(spark: SparkSession, root: str) -> DataFrame:
    from ludoscope.plans import matching
    return score_band_sales(matching.fct_enriched(spark, root))


def report_regional_preferences(spark: SparkSession, root: str) -> DataFrame:
    m = SalesMarts(spark, root)
    return regional_preferences(m.fct)


def publisher_ranking_by_year_query(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    m = SalesMarts(spark, root)
    return publisher_ranking_by_year(m.fct, k=k)


def platform_lifecycle_query(spark: SparkSession, root: str) -> DataFrame:
    return platform_lifecycle(sales.fct_sales(spark, root))


def cross_platform_titles_query(spark: SparkSession, root: str) -> DataFrame:
    return cross_platform_titles(sales.fct_sales(spark, root))


def esrb_rating_sales_query(spark: SparkSession, root: str) -> DataFrame:
    return esrb_rating_sales(sales.fct_sales(spark, root))


def manufacturer_region_share_query(spark: SparkSession, root: str) -> DataFrame:
    return manufacturer_region_share(sales.fct_sales(spark, root))


def publisher_platform_affinity_query(spark: SparkSession, root: str) -> DataFrame:
    return publisher_platform_affinity(SalesMarts(spark, root).fct)


def sales_cube_query(spark: SparkSession, root: str) -> DataFrame:
    return sales_cube(SalesMarts(spark, root).fct)


def publisher_genre_concentration_query(spark: SparkSession, root: str) -> DataFrame:
    m = SalesMarts(spark, root)
    return publisher_genre_concentration(m.fct)


def publisher_yoy_growth_query(spark: SparkSession, root: str) -> DataFrame:
    m = SalesMarts(spark, root)
    return publisher_yoy_growth(m.fct)


def platform_rolling_sales_query(spark: SparkSession, root: str) -> DataFrame:
    return platform_rolling_sales(sales.fct_sales(spark, root))


def score_gap_by_genre_query(spark: SparkSession, root: str) -> DataFrame:
    m = SalesMarts(spark, root)
    return score_gap_by_genre(m.fct)


def genre_playtime_stats_query(spark: SparkSession, root: str) -> DataFrame:
    games = catalog.games_merge(spark, root)
    return genre_playtime_stats(catalog.stage_catalog(games), catalog.child_rows(games))
