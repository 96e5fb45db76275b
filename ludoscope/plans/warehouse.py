"""The whole warehouse in one job, and its enriched fact kept current between whole loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.functions import title_key
from ludoscope.operators import quality
from ludoscope.plans import contracts, jobs, matching
from ludoscope.plans.catalog_update import write_update
from ludoscope.session import fresh_dir, stored
from ludoscope.sinks.store import TableStore
from ludoscope.sources import tables

#: What the enriched fact takes from the catalogue.
SCORES = ["metacritic_score", "user_rating", "ratings_count", "average_playtime_hours"]


def refresh(store: TableStore, snapshot: DataFrame, seed: DataFrame, landed: DataFrame) -> DataFrame:
    """Load both feeds, rebuild and check every table and publish all of them together.

    The sales snapshot replaces the former one; landed paging runs are applied
    to the catalogue. The enriched fact joins each sales row to at most one game
    per title. If any contract fails the job raises and every published table
    stays as it was; otherwise all of them are published at once, with a note of
    their row counts. Returns the published enriched fact.
    """
    built, folders = jobs.write_sales(store, snapshot, seed)
    games, paths, _ = write_update(store.spark, store, landed)
    built = {**built, **games}
    enriched = matching.enrich(built["fct_sales"], matching.one_game_per_title(built["fct_catalog"]))
    _publish_with_fact(store, built, {**folders, **paths}, enriched)
    return store.read("fct_enriched")


def _publish_with_fact(store: TableStore, built: dict[str, DataFrame], folders: dict[str, str],
                       enriched: DataFrame) -> None:
    """Write the enriched fact, check all contracts and publish it with the other tables."""
    path = store.write("fct_enriched", enriched, contracts.null_measures("fct_enriched"))
    built = {**built, "fct_enriched": store.spark.read.parquet(path)}
    jobs.gate(quality.evaluate(contracts.CHECKS, built, store.measured))
    store.publish({**folders, "fct_enriched": path}, jobs.row_counts(store))


def update_enriched(store: TableStore, landed: DataFrame) -> DataFrame:
    """Apply landed paging runs to the stored catalogue and the enriched fact.

    Only sales rows are joined again whose title now has a game with other scores,
    gained one or lost it. Returns these rows with their new scores and whether they were
    added, removed or changed. All tables are published together once every contract
    passes; runs that are already applied change nothing.
    """
    spark, folders = store.spark, store.folders()
    sales_tables = {n: spark.read.parquet(folders[n]) for n in contracts.SALES_TABLES}
    former = store.read("fct_catalog")
    built, paths, _ = write_update(spark, store, landed)
    now = built["fct_catalog"]

    def scores(fact: DataFrame, name: str) -> DataFrame:
        return matching.one_game_per_title(fact).select(
            title_key("game_name").alias("title"), F.struct(*SCORES).alias(name))
    changed = stored(scores(now.limit(0) if former is None else former, "before")
                     .join(scores(now, "after"), "title", "full_outer").where("NOT before <=> after"), "changed-games")
    fact = sales_tables["fct_sales"].withColumn("title", title_key("game_name"))
    rows = fact.where(F.col("release_year") <= matching.LAST_SALES_YEAR).join(changed, "title")
    if paths:
        again = rows.where("after IS NOT NULL").select("*", "after.*").select(*matching.ENRICHED_COLUMNS)
        old = store.read("fct_enriched")
        kept = again if old is None else old.withColumn("title", title_key("game_name")) \
            .join(changed, "title", "left_anti").select(*matching.ENRICHED_COLUMNS).unionByName(again)
        _publish_with_fact(store, {**sales_tables, **built}, paths, kept)
    return rows.select(
        "game_name", "platform_code", F.when(F.col("before").isNull(), "added")
        .when(F.col("after").isNull(), "removed").otherwise("changed").alias("change"), "after.*")


def warehouse_refresh(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The published enriched fact after loading all raw tables in ``root``."""
    store = TableStore(spark, store_root or fresh_dir(spark, "warehouse"))
    return refresh(store, tables.sales_rows(spark, root), tables.platform_lookup(spark, root),
                   tables.api_pages(spark, root))
