"""Bring the stored sales tables up to date when a new snapshot arrives.

The stored and the new snapshot are compared by title and platform: the number of
lines and a fingerprint of them, whatever their order. Only titles that differ are
staged again and replace their rows in the staged sales and the fact. The dashboard's
totals are kept as exact sums and counts per group, so changed rows can be taken out and put in
without adding up the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoscope.functions import fingerprint, is_not_blank, trim_spaces
from ludoscope.operators import quality
from ludoscope.plans import contracts, jobs, sales
from ludoscope.session import stored
from ludoscope.sinks.store import TableStore
from ludoscope.sources import tables

KEY = ["game_name", "platform"]
GROUP = ["figure", "release_year", "name"]
MONEY = "decimal(38,6)"


def changed_titles(old: DataFrame, new: DataFrame) -> DataFrame:
    """Titles and platforms whose lines differ between two snapshots, with old_lines and new_lines.

    Lines without a title or platform, which are never staged, form one group with null names.
    """
    def prints(snapshot: DataFrame, old_lines: int) -> DataFrame:
        staged = is_not_blank("NAME") & is_not_blank("PLATFORM")
        return snapshot.select(
            F.when(staged, trim_spaces("NAME")).alias("game_name"),
            F.when(staged, trim_spaces("PLATFORM")).alias("platform"),
            F.lit(old_lines).cast("bigint").alias("old"), F.lit(1 - old_lines).cast("bigint").alias("new"),
            fingerprint(snapshot, tables.SALES_COLUMNS).alias("print"))
    # Each line adds its fingerprint on one side and takes it away on the other.
    signed = (F.col("print").cast("decimal(38,0)") * (F.col("new") - F.col("old"))).cast("decimal(38,0)")
    return prints(old, 1).unionByName(prints(new, 0)).groupBy(*KEY).agg(
        F.sum("old").alias("old_lines"), F.sum("new").alias("new_lines"), F.sum(signed).alias("rest"),
        F.bit_xor(F.xxhash64("print")).alias("parity")) \
        .where("old_lines != new_lines OR rest != 0 OR parity != 0").drop("rest", "parity")


@dataclass
class Update:
    """Sales tables written for a new snapshot but not yet published."""

    built: dict[str, DataFrame]
    folders: dict[str, str]
    #: Changed titles with their number of lines and their fact rows before and after.
    titles: DataFrame
    #: Fact rows (before and after) that the dashboard's totals must exchange.
    moved: DataFrame


def write_update(store: TableStore, snapshot: DataFrame, seed: DataFrame) -> Update:
    """Write the sales tables of ``snapshot`` from the stored ones and the titles that changed."""
    names = ["vgsales", *contracts.SALES_TABLES]
    folders = store.folders()
    old = {n: store.spark.read.parquet(folders[n]) for n in names}
    titles = stored(changed_titles(old["vgsales"], snapshot), "changed-titles")
    new_seed = not (seed.exceptAll(old["platform_seed"]).isEmpty() and old["platform_seed"].exceptAll(seed).isEmpty())
    if titles.isEmpty() and not new_seed:
        facts = _with_facts(titles, old["fct_sales"], old["fct_sales"])
        return Update(old, {}, facts, facts)

    named = titles.where("game_name IS NOT NULL").select(*KEY)
    again = snapshot.join(named, (trim_spaces(snapshot["NAME"]) == named["game_name"])
                          & (trim_spaces(snapshot["PLATFORM"]) == named["platform"]), "left_semi")

    steps = {
        "vgsales": lambda t: snapshot,
        "platform_seed": lambda t: seed,
        "changed_sales": lambda t: sales.stage_sales(again),
        "stg_sales": lambda t: old["stg_sales"].join(named, KEY, "left_anti").select(
            t["changed_sales"].columns).unionByName(t["changed_sales"]),
        # Each row follows from its staged row alone, which takes no shuffle.
        "fct_sales": lambda t: sales.fact_sales(t["stg_sales"], seed),
        "dim_genre": lambda t: sales.dim_genre(t["stg_sales"]),
        "dim_publisher": lambda t: sales.dim_publisher(t["stg_sales"]),
        "dim_platform": lambda t: sales.dim_platform(t["stg_sales"], seed),
    }
    depends = {"vgsales": [], "platform_seed": [], "changed_sales": [], "stg_sales": ["changed_sales"],
               "fct_sales": ["stg_sales"], "dim_genre": ["stg_sales"],
               "dim_publisher": ["stg_sales"], "dim_platform": ["stg_sales"]}
    built, paths = jobs.write_in_levels(store.spark, store, steps, depends)
    facts = _with_facts(titles, old["fct_sales"], sales.fact_sales(built["changed_sales"], seed))
    # With another platform seed, rows of unchanged titles can differ as well.
    every = built["fct_sales"].select("game_name", F.col("platform_code").alias("platform")).unionByName(
        titles.select(*KEY)).distinct()
    return Update(built, {n: paths[n] for n in names}, facts,
                  _with_facts(every, old["fct_sales"], built["fct_sales"]) if new_seed else facts)


def _with_facts(titles: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """``titles`` with their fact rows ``before`` and ``after``, null where there is none."""
    named = titles.where("game_name IS NOT NULL")

    def facts(fact: DataFrame, name: str) -> DataFrame:
        # Rows of other titles are dropped first, so that few are shuffled.
        return fact.join(named.select("game_name", F.col("platform").alias("platform_code")),
                         ["game_name", "platform_code"], "left_semi").select(
            "game_name", F.col("platform_code").alias("platform"), F.struct(*sales.FCT_SALES_COLUMNS).alias(name))
    return named.join(facts(old, "before"), KEY, "left").join(facts(new, "after"), KEY, "left")


def publish_update(store: TableStore, update: Update, more: dict[str, str] | None = None) -> None:
    """Check the contracts of the written tables, then publish all of them together."""
    if update.folders:
        jobs.gate(quality.evaluate(contracts.checks_for(contracts.SALES_TABLES), update.built, store.measured))
    if update.folders or more:
        store.publish({**update.folders, **(more or {})}, jobs.row_counts(store))


def update_sales(store: TableStore, snapshot: DataFrame, seed: DataFrame) -> DataFrame:
    """Apply a new snapshot to the stored sales tables; return what changed per title and platform.

    ``fact_change`` tells whether the sales fact gained, lost or changed the row, or kept
    it as it was. A failed contract raises ``ContractError`` and leaves the published
    tables; a snapshot that is already applied changes nothing.
    """
    update = write_update(store, snapshot, seed)
    publish_update(store, update)
    return update.titles.select(
        "game_name", F.col("platform").alias("platform_code"), "old_lines", "new_lines",
        F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
        .when(F.col("before").eqNullSafe(F.col("after")), "same").otherwise("changed").alias("fact_change"))


def grouped_totals(fact: DataFrame, dim_genre: DataFrame, sign: int = 1) -> DataFrame:
    """Rows, non-null values and exact sum of sales per group of every dashboard figure.

    With ``sign`` -1 they are negative, to be taken out of stored totals.
    """
    year, none = F.col("release_year"), F.lit(None)
    figures = [("total", none, none, "global_sales"), ("title", none, F.col("game_name"), "global_sales"),
               ("genre", none, F.col("genre_name"), "global_sales"),
               ("genre_year", year, F.col("genre_name"), "global_sales"),
               ("manufacturer", none, F.col("manufacturer"), "global_sales"),
               ("platform_year", year, F.col("platform_code"), "global_sales"),
               *[("region", none, F.lit(r.split("_")[0].upper()), r) for r in sales.REGIONS]]
    each = F.explode(F.array(*[F.struct(
        F.lit(figure).alias("figure"), y.cast("int").alias("release_year"), name.cast("string").alias("name"),
        F.col(column).cast("decimal(20,6)").alias("sales")) for figure, y, name, column in figures]))
    return fact.join(dim_genre, "genre_id", "left").select(each.alias("at")).select("at.*") \
        .groupBy(*GROUP).agg((sign * F.count(F.lit(1))).alias("rows"), (sign * F.count("sales")).alias("valued"),
                             (sign * F.coalesce(F.sum("sales"), F.lit(0))).cast(MONEY).alias("total"))


def update_totals(store: TableStore, snapshot: DataFrame, seed: DataFrame) -> DataFrame:
    """Apply a new snapshot and keep the dashboard's stored totals current from the changed rows.

    Returns every group of every figure with its rows and sales before and after; sales
    are null where no row has a value. Totals and sales tables are published together.
    """
    genres = store.read("dim_genre")
    before = store.read("dashboard_totals")
    built_now = before is None
    if built_now:
        before = grouped_totals(store.read("fct_sales"), genres)
    before = stored(before, "totals-before")
    update = write_update(store, snapshot, seed)
    moved = stored(update.moved.where("NOT before <=> after").select("before", "after"), "moved-rows")
    changes = grouped_totals(moved.where("before IS NOT NULL").select("before.*"), genres, -1).unionByName(
        grouped_totals(moved.where("after IS NOT NULL").select("after.*"), update.built["dim_genre"]))
    measures = ["rows", "valued", "total"]
    sides = before.select(*GROUP, *[F.col(m).alias(f"old_{m}") for m in measures], *measures).unionByName(
        changes.select(*GROUP, *[F.lit(0).cast(before.schema[m].dataType).alias(f"old_{m}") for m in measures],
                       *measures))
    both = stored(sides.groupBy(*GROUP).agg(*[
        F.sum(m).cast(before.schema[m.removeprefix("old_")].dataType).alias(m)
        for m in [*[f"old_{m}" for m in measures], *measures]]), "totals")
    folders = {}
    if built_now or update.folders:
        folders["dashboard_totals"] = store.write(
            "dashboard_totals", both.where("rows > 0").select(*GROUP, *measures))
    publish_update(store, update, folders)
    return both.select(
        *GROUP, F.col("old_rows"), F.col("rows").alias("new_rows"),
        F.when(F.col("old_valued") > 0, F.col("old_total").cast("double")).alias("old_sales"),
        F.when(F.col("valued") > 0, F.col("total").cast("double")).alias("new_sales"))
