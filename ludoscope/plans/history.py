"""Time travel over the catalogue loads: snapshots, versions, lateness, metrics.

All of these follow from the per-load winners of ``games_merge``: the
record an id would store if a load were applied on its own. Windows
partition by game id and run over one row per load that contained the id,
so their size is the number of loads, not the number of raw records.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludoscope.functions import parse_instant
from ludoscope.operators.pick import last_per_key
from ludoscope.plans import catalog

DEFAULT_CUT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

VERSION_FIELDS = ["name", "rating", "ratings_count", "metacritic", "playtime",
                  "esrb_rating", "genres", "platforms"]


def load_winners(flat: DataFrame) -> DataFrame:
    """Per (id, load): the winning record within that load, with ``loaded_at``."""
    order = [parse_instant("updated"), F.col("page"), F.col("position")]
    return last_per_key(flat, {"id": "id", "load_id": "load_id", "loaded_at": "loaded_at"},
                        order, catalog.RECORD_FIELDS[1:])


def as_of(flat: DataFrame, when: dt.datetime | str = DEFAULT_CUT) -> DataFrame:
    """The merged games table as it stood at ``when`` (loads up to it)."""
    cut = F.lit(when).cast("timestamp")
    return catalog.merge_loads(flat.where(F.col("loaded_at") <= cut))


def version_history(flat: DataFrame) -> DataFrame:
    """Slowly changing history: one row per run of equal consecutive winners."""
    winners = load_winners(flat)
    w = Window.partitionBy("id").orderBy("loaded_at", "load_id")
    sig = F.struct(*[F.col(c) for c in VERSION_FIELDS])
    prev = F.lag(sig).over(w)
    first_load = F.row_number().over(w) == 1
    # eqNullSafe compares structs field by field, nulls equal, arrays by element.
    starts = winners.withColumn("_new", first_load | ~sig.eqNullSafe(prev)) \
        .where("_new")
    wv = Window.partitionBy("id").orderBy("loaded_at", "load_id")
    versions = starts.select(
        "id",
        F.row_number().over(wv).cast("int").alias("version"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(wv).alias("valid_to"),
        *VERSION_FIELDS)
    return versions.select("id", "version", "valid_from", "valid_to",
                           F.col("valid_to").isNull().alias("is_current"), *VERSION_FIELDS)


def rating_drift(flat: DataFrame) -> DataFrame:
    """Change of each game's user rating between consecutive loads containing it.

    One row per (game, load) after the game's first load: the rating its
    winning record carries, the rating of the previous load, and the change.
    Sudden drops or jumps point at review bombing or data errors.
    """
    winners = load_winners(flat).select("id", "load_id", "loaded_at", "rating")
    w = Window.partitionBy("id").orderBy("loaded_at", "load_id")
    with_prev = winners.select("*", F.lag("rating").over(w).alias("prev_rating"),
                               F.row_number().over(w).alias("_n"))
    return with_prev.where(F.col("_n") > 1).select(
        "id", "load_id", "loaded_at", "rating", "prev_rating",
        (F.col("rating") - F.col("prev_rating")).alias("change"))


def late_updates(flat: DataFrame) -> DataFrame:
    """Records whose change time is not after one already loaded for the same id.

    Compares each record with the greatest instant of the id's records in
    strictly earlier loads.
    """
    inst = flat.select("id", "load_id", "loaded_at", "page", "position",
                       parse_instant("updated").alias("updated_at"))
    per_load = inst.groupBy("id", "loaded_at", "load_id").agg(F.max("updated_at").alias("m"))
    w = Window.partitionBy("id").orderBy("loaded_at", "load_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prior = per_load.select("id", "load_id", "loaded_at", F.max("m").over(w).alias("prior_max"))
    joined = inst.join(prior, ["id", "load_id", "loaded_at"])
    return joined.where(F.col("updated_at").isNotNull() & F.col("prior_max").isNotNull()
                        & (F.col("updated_at") <= F.col("prior_max"))) \
        .select("id", "load_id", "page", "position", "updated_at", "prior_max")


def load_metrics(records: DataFrame) -> DataFrame:
    """Per load: when, how many records and distinct ids, and the record width."""
    return records.groupBy("load_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("id").alias("distinct_ids"),
    ).withColumn("columns", F.lit(len(catalog.RECORD_FIELDS)).cast("int"))


def top_rated(games: DataFrame, n: int = 10_000) -> DataFrame:
    """The n games with the highest rating (null lowest), ties by smaller id."""
    order = [F.col("rating").desc_nulls_last(), F.col("id").asc()]
    top = games.select("id", "name", "rating", "ratings_count").orderBy(*order).limit(n)
    # The ranking window runs over at most n rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", "name", "rating", "ratings_count")


# ---- query entry points over a folder of raw tables -------------------------

def catalog_as_of(spark: SparkSession, root: str,
                  when: dt.datetime | str = DEFAULT_CUT) -> DataFrame:
    return as_of(catalog.flat_records(spark, root), when)


def catalog_version_history(spark: SparkSession, root: str) -> DataFrame:
    return version_history(catalog.flat_records(spark, root))


def catalog_rating_drift(spark: SparkSession, root: str) -> DataFrame:
    return rating_drift(catalog.flat_records(spark, root))


def late_updates_query(spark: SparkSession, root: str) -> DataFrame:
    return late_updates(catalog.flat_records(spark, root))


def load_metrics_query(spark: SparkSession, root: str) -> DataFrame:
    from ludoscope.sources import tables
    return load_metrics(tables.game_records(spark, root))


def topk_by_rating(spark: SparkSession, root: str, n: int = 10_000) -> DataFrame:
    return top_rated(catalog.games_merge(spark, root), n)
