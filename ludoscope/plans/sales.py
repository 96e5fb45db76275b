"""Sales side of the star schema: staging, dimensions and the sales fact.

    sales_rows --stg_sales--> dim_genre, dim_publisher, dim_platform(+seed)
                                   \\--> fct_sales

Staging deduplicates the snapshot to one row per trimmed title and
platform. The dimensions' keys are MD5 hashes of their natural values, so
the fact derives genre_id and publisher_id from its own columns instead of
joining back to the dimensions: the same result without two shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.functions import (is_not_blank, plain_decimal, round_to_int,
                                 surrogate_key, trim_spaces)
from ludoscope.operators.pick import ASC, DESC, first_per_key
from ludoscope.sources import tables

REGIONS = ["na_sales", "eu_sales", "jp_sales", "other_sales"]

STG_SALES_COLUMNS = [
    "game_platform_id", "game_id", "game_name", "platform", "release_year",
    "genre", "publisher", "developer", "esrb_rating", "na_sales", "eu_sales",
    "jp_sales", "other_sales", "critic_score", "critic_count", "user_score",
    "user_count",
]

FCT_SALES_COLUMNS = [
    "game_platform_id", "game_id", "platform_code", "platform_name",
    "manufacturer", "genre_id", "publisher_id", "game_name", "developer",
    "release_year", "esrb_rating", "na_sales", "eu_sales", "jp_sales",
    "other_sales", "global_sales", "critic_score", "critic_count",
    "user_score", "user_count",
]


def dedup_sales(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Best raw row per (trimmed NAME, trimmed PLATFORM), raw columns kept.

    Drops rows with a blank title or platform. The best row has the
    greatest GLOBAL_SALES (nulls last); ties go to the row smallest in
    NAME, PLATFORM and then the other columns in file order (nulls last).
    Adds the group key as ``_name`` and ``_platform``. Columns named in ``carry``
    follow from that key; where ``raw`` is stored in buckets of one, no row is shuffled.
    """
    kept = raw.where(is_not_blank("NAME") & is_not_blank("PLATFORM"))
    order = [("GLOBAL_SALES", DESC)] + [(c, ASC) for c in tables.SALES_COLUMNS]
    return first_per_key(
        kept,
        {"_name": trim_spaces("NAME"), "_platform": trim_spaces("PLATFORM"), **{c: c for c in carry}},
        order, tables.SALES_COLUMNS)


def stage_sales(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean, deduplicate, type and key the raw sales snapshot.

    Columns named in ``carry``, as in ``dedup_sales``, pass through at the end.
    """
    best = dedup_sales(raw, carry)
    return best.select(
        surrogate_key("NAME", "PLATFORM").alias("game_platform_id"),
        surrogate_key("NAME").alias("game_id"),
        F.col("_name").alias("game_name"),
        F.col("_platform").alias("platform"),
        round_to_int("YEAR_OF_RELEASE").alias("release_year"),
        trim_spaces("GENRE").alias("genre"),
        trim_spaces("PUBLISHER").alias("publisher"),
        trim_spaces("DEVELOPER").alias("developer"),
        trim_spaces("RATING").alias("esrb_rating"),
        F.col("NA_SALES").alias("na_sales"),
        F.col("EU_SALES").alias("eu_sales"),
        F.col("JP_SALES").alias("jp_sales"),
        F.col("OTHER_SALES").alias("other_sales"),
        round_to_int("CRITIC_SCORE").alias("critic_score"),
        round_to_int("CRITIC_COUNT").alias("critic_count"),
        plain_decimal("USER_SCORE").alias("user_score"),
        round_to_int("USER_COUNT").alias("user_count"),
        *carry,
    )


def _value_dimension(stg: DataFrame, column: str, prefix: str) -> DataFrame:
    """Distinct non-blank staged values of ``column`` keyed by their MD5."""
    values = stg.select(F.col(column).alias(f"{prefix}_name")) \
        .where(F.col(f"{prefix}_name") != "").distinct()
    return values.select(surrogate_key(f"{prefix}_name").alias(f"{prefix}_id"),
                         f"{prefix}_name")


def dim_genre(stg: DataFrame) -> DataFrame:
    """Genre dimension: distinct non-blank staged genres, case-sensitive."""
    return _value_dimension(stg, "genre", "genre")


def dim_publisher(stg: DataFrame) -> DataFrame:
    """Publisher dimension: distinct non-blank staged publishers."""
    return _value_dimension(stg, "publisher", "publisher")


def dim_platform(stg: DataFrame, seed: DataFrame) -> DataFrame:
    """Platform codes seen in staged sales, named from the seed (exact match)."""
    codes = stg.select(F.col("platform").alias("platform_code")).distinct()
    return codes.join(seed, "platform_code", "left") \
        .select("platform_code", "platform_name", "manufacturer")


def dimension_id(value: str) -> F.Column:
    """The dimension key a staged value resolves to; null for blank values.

    Equal to looking the value up in ``dim_genre``/``dim_publisher``, which
    hold exactly the staged non-blank values keyed by their MD5.
    """
    v = F.col(value)
    return F.when(v != "", surrogate_key(v))


def global_sales(*regions: str) -> F.Column:
    """Exact decimal sum of the regions rounded half up to 2 places, as double.

    Null when any region is null.
    """
    total = None
    for r in regions:
        d = F.col(r).cast("decimal(30,10)")
        total = d if total is None else total + d
    return F.round(total, 2).cast("double")


def fact_sales(stg: DataFrame, seed: DataFrame, with_names: bool = False,
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Sales fact: one row per staged row, dimensions resolved, total recomputed.

    The seed is a small lookup keyed by code, so the join is a broadcast
    hash join when the planner sees its size, a shuffle join otherwise; the
    codes are unique, so it never multiplies rows. ``with_names`` adds
    ``genre_name`` and ``publisher_name``, the dimension names the keys
    resolve to, so analyses need not join the dimensions back. Columns named
    in ``carry`` pass through at the end.
    """
    lookup = seed.select("platform_code", "platform_name", "manufacturer")
    joined = stg.join(lookup, stg["platform"] == lookup["platform_code"], "left")
    return joined.select(
        "game_platform_id", "game_id",
        F.col("platform").alias("platform_code"),
        "platform_name", "manufacturer",
        dimension_id("genre").alias("genre_id"),
        dimension_id("publisher").alias("publisher_id"),
        "game_name", "developer", "release_year", "esrb_rating",
        *REGIONS,
        global_sales(*REGIONS).alias("global_sales"),
        "critic_score", "critic_count", "user_score", "user_count",
        *([F.when(F.col("genre") != "", F.col("genre")).alias("genre_name"),
           F.when(F.col("publisher") != "", F.col("publisher")).alias("publisher_name")]
          if with_names else []),
        *carry,
    )


# ---- query entry points over a folder of raw tables -------------------------

def stg_sales(spark: SparkSession, root: str) -> DataFrame:
    return stage_sales(tables.sales_rows(spark, root))


def stg_all_sales(spark: SparkSession, root: str) -> DataFrame:
    """Both sales deliveries, staged together."""
    return stage_sales(tables.sales_rows(spark, root).unionByName(tables.series_rows(spark, root)))


def dim_genre_table(spark: SparkSession, root: str) -> DataFrame:
    return dim_genre(stg_sales(spark, root))


def dim_publisher_table(spark: SparkSession, root: str) -> DataFrame:
    return dim_publisher(stg_sales(spark, root))


def dim_platform_table(spark: SparkSession, root: str) -> DataFrame:
    return dim_platform(stg_sales(spark, root), tables.platform_lookup(spark, root))


def fct_sales(spark: SparkSession, root: str) -> DataFrame:
    return fact_sales(stg_sales(spark, root), tables.platform_lookup(spark, root))


# ---- profiles of the raw snapshot and the staged sales ----------------------

def unmapped_platforms(fct: DataFrame, seed: DataFrame) -> DataFrame:
    """Staged platform codes the seed does not name, with rows and sales."""
    from ludoscope.operators.shares import money_sum
    missing = fct.join(seed.select("platform_code"), "platform_code", "left_anti")
    return missing.groupBy("platform_code").agg(
        F.count(F.lit(1)).alias("rows"), money_sum("global_sales").alias("global_sales"))


def key_collisions(stg: DataFrame) -> DataFrame:
    """Staged titles that received several game keys (keys hash the raw title)."""
    per = stg.groupBy("game_name").agg(F.count_distinct("game_id").alias("game_ids"),
                                       F.count(F.lit(1)).alias("rows"))
    return per.where(F.col("game_ids") > 1)


def duplicate_profile(raw: DataFrame) -> DataFrame:
    """Per duplicated (title, platform): copies, distinct copies, kept and dropped sales."""
    kept = raw.where(is_not_blank("NAME") & is_not_blank("PLATFORM")) \
        .withColumn("_name", trim_spaces("NAME")).withColumn("_platform", trim_spaces("PLATFORM"))
    gs = F.col("GLOBAL_SALES").cast("decimal(20,6)")
    groups = kept.groupBy("_name", "_platform").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in tables.SALES_COLUMNS])).alias("distinct_rows"),
        F.sum(gs).alias("_total"), F.count(gs).alias("_valued")).where(F.col("rows") > 1)
    best = dedup_sales(raw).select("_name", "_platform", F.col("GLOBAL_SALES").alias("kept"))
    j = groups.join(best, ["_name", "_platform"])
    dropped = F.when(F.col("kept").isNull(), F.col("_total")) \
        .when(F.col("_valued") > 1, F.col("_total") - F.col("kept").cast("decimal(20,6)"))
    return j.select(F.col("_name").alias("game_name"), F.col("_platform").alias("platform"),
                    "rows", "distinct_rows", F.col("kept").alias("kept_global_sales"),
                    dropped.cast("double").alias("dropped_global_sales"))


_FIRST_YEAR, _LAST_YEAR = 1950, 2030  # plausible release years
_SALES_DOUBLES = ["NA_SALES", "EU_SALES", "JP_SALES", "OTHER_SALES", "GLOBAL_SALES"]


def column_profile(raw: DataFrame, seed: DataFrame) -> DataFrame:
    """Per raw column: rows, nulls, blanks and values outside the column's domain."""
    codes = seed.select(F.col("platform_code").alias("_code"), F.lit(True).alias("_known"))
    flagged = raw.join(codes, trim_spaces("PLATFORM") == F.col("_code"), "left")
    text_cols = set(tables.SALES_TEXT_COLUMNS)

    def invalid(c: str) -> F.Column:
        x = F.col(c)
        if c == "YEAR_OF_RELEASE":
            return F.isnan(x) | (x != F.floor(x)) | (x < _FIRST_YEAR) | (x > _LAST_YEAR)
        if c == "CRITIC_SCORE":
            return F.isnan(x) | (x < 0) | (x > 100)
        if c in _SALES_DOUBLES:
            return F.isnan(x) | (x < 0)
        if c in ("CRITIC_COUNT", "USER_COUNT"):
            return F.isnan(x) | (x < 0) | (x != F.floor(x))
        if c == "USER_SCORE":
            v = plain_decimal(x)
            return is_not_blank(x) & (v.isNull() | (v < 0) | (v > 10))
        if c == "PLATFORM":
            return is_not_blank(x) & F.col("_known").isNull()
        return F.lit(False)

    aggs = []
    for c in tables.SALES_COLUMNS:
        x = F.col(c)
        blank = (x.isNotNull() & (trim_spaces(x) == "")) if c in text_cols else F.lit(False)
        aggs += [F.count_if(x.isNull()).alias(f"{c}__nulls"),
                 F.count_if(blank).alias(f"{c}__blanks"),
                 F.count_if(x.isNotNull() & F.coalesce(invalid(c), F.lit(False))).alias(f"{c}__invalid")]
    row = flagged.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    n = len(tables.SALES_COLUMNS)
    stacked = F.stack(F.lit(n), *[x for c in tables.SALES_COLUMNS for x in (
        F.lit(c), F.col(f"{c}__nulls"), F.col(f"{c}__blanks"), F.col(f"{c}__invalid"))])
    return row.select("_rows", stacked.alias("column_name", "nulls", "blanks", "invalid")) \
        .select("column_name", F.col("_rows").alias("rows"), "nulls", "blanks", "invalid")


def unmapped_platforms_query(spark: SparkSession, root: str) -> DataFrame:
    seed = tables.platform_lookup(spark, root)
    return unmapped_platforms(fact_sales(stg_sales(spark, root), seed), seed)


def sales_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    return key_collisions(stg_sales(spark, root))


def sales_duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_profile(tables.sales_rows(spark, root))


def column_value_profile(spark: SparkSession, root: str) -> DataFrame:
    return column_profile(tables.sales_rows(spark, root), tables.platform_lookup(spark, root))
