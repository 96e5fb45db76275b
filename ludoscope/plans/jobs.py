"""Whole jobs: build, check and publish the marts.

A job writes each model once as a new table version, reads the written
version back for the models built on it (so no plan is computed twice and
lineage stays short), evaluates the contracts over the written tables and
publishes only what passed. Rows and nulls are counted while the tables are written.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.operators import quality
from ludoscope.plans import catalog, contracts, matching, sales
from ludoscope.session import fresh_dir
from ludoscope.sinks.store import TableStore
from ludoscope.sources import tables

Builder = Callable[[dict[str, DataFrame]], DataFrame]

# What each table is computed from when written. The sales fact derives its
# dimension keys from its own columns, so it needs only staging and the seed
# and is written alongside the dimensions.
WRITE_DEPENDS = dict(contracts.BUILT_FROM, fct_sales=["stg_sales", "platform_seed"])

# How each model is built from the already written tables (and raw inputs).
def _builders(spark: SparkSession, root: str) -> dict[str, Builder]:
    return {
        "platform_seed": lambda t: tables.platform_lookup(spark, root),
        "stg_catalog": lambda t: catalog.stg_catalog(spark, root),
        "stg_sales": lambda t: sales.stg_sales(spark, root),
        "dim_genre": lambda t: sales.dim_genre(t["stg_sales"]),
        "dim_publisher": lambda t: sales.dim_publisher(t["stg_sales"]),
        "dim_platform": lambda t: sales.dim_platform(t["stg_sales"], t["platform_seed"]),
        "fct_catalog": lambda t: catalog.fact_catalog(t["stg_catalog"]),
        "fct_sales": lambda t: sales.fact_sales(t["stg_sales"], t["platform_seed"]),
        "fct_enriched": lambda t: matching.enrich(t["fct_sales"], t["fct_catalog"]),
    }


def _levels(names: list[str], depends: dict[str, list[str]]) -> list[list[str]]:
    """Group tables into levels whose members depend only on earlier levels."""
    done: set[str] = set()
    levels = []
    todo = list(names)
    while todo:
        level = [n for n in todo if all(d in done or d not in names for d in depends[n])]
        levels.append(level)
        done.update(level)
        todo = [n for n in todo if n not in done]
    return levels


def write_in_levels(spark: SparkSession, store: TableStore, builders: dict[str, Builder],
                    depends: dict[str, list[str]],
                    built: dict[str, DataFrame] | None = None) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Write tables in dependency order; return the read-back tables and paths.

    Tables of one dependency level are independent, so their writes are
    submitted together and Spark schedules the jobs side by side. Each
    builder gets the already written tables.
    """
    built = dict(built or {})
    paths: dict[str, str] = {}
    for level in _levels(list(builders), depends):
        plans = {name: builders[name](built) for name in level}
        with ThreadPoolExecutor(max_workers=len(plans)) as pool:
            written = dict(zip(plans, pool.map(
                lambda n: store.write(n, plans[n], contracts.null_measures(n)), plans)))
        for name, path in written.items():
            paths[name] = path
            built[name] = spark.read.parquet(path)
    return built, paths


def write_models(spark: SparkSession, root: str, store: TableStore,
                 names: list[str] | None = None) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Write the nine models in dependency order; return read-back tables and paths."""
    builders = _builders(spark, root)
    chosen = {n: builders[n] for n in (names or contracts.BUILD_ORDER)}
    return write_in_levels(spark, store, chosen, WRITE_DEPENDS)


def _store(spark: SparkSession, store_root: str | None, label: str) -> TableStore:
    return TableStore(spark, store_root or fresh_dir(spark, label))


def built_tables(spark: SparkSession, root: str, store_root: str | None = None) -> dict[str, DataFrame]:
    """All nine models for contract evaluation: the stored ones, else built and stored.

    Stored tables are taken as they are, whatever their contracts say.
    """
    store = _store(spark, store_root, "models")
    folders = store.folders()
    if set(contracts.BUILD_ORDER) <= set(folders):
        return {n: spark.read.parquet(folders[n]) for n in contracts.BUILD_ORDER}
    built, paths = write_models(spark, root, store)
    store.publish(paths)
    return built


def check_stored_marts(spark: SparkSession, store: TableStore) -> DataFrame:
    """Evaluate the declared contracts on the stored marts, as they are.

    Nothing is rebuilt or changed. The breaking values of every failed
    declaration go to the store's ``contract_violations`` table.
    """
    marts = {n: store.read(n) for n in contracts.MARTS}
    absent = [n for n, t in marts.items() if t is None]
    if absent:
        raise LookupError(f"tables not stored: {', '.join(absent)}")
    checks = contracts.checks_for(contracts.MARTS)
    store.publish({"contract_violations": store.write(
        "contract_violations", quality.breaking_values(checks, marts))})
    return quality.summary(checks, store.read("contract_violations"))


def full_build(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Build and check every model; publish a table only when it and all its
    ancestors pass their own contracts. Returns one summary row per table.
    """
    store = _store(spark, store_root, "full-build")
    built, paths = write_models(spark, root, store)
    report = quality.evaluate(contracts.CHECKS, built, store.measured)
    failed = {r["table_name"]: r["n"] for r in
              report.where(~F.col("passed")).groupBy("table_name")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    summary = []
    to_publish = {}
    for name in contracts.BUILD_ORDER:
        ok = failed.get(name, 0) == 0 and all(failed.get(a, 0) == 0
                                              for a in contracts.ancestors(name))
        summary.append((name, store.measured[name]["rows"], int(failed.get(name, 0)), ok))
        if ok:
            to_publish[name] = paths[name]
    store.publish(to_publish)
    return spark.createDataFrame(
        summary, "table_name string, rows bigint, failed_checks int, published boolean")


def dq_report(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The 38 contracts evaluated over freshly built tables."""
    return quality.evaluate(contracts.CHECKS, built_tables(spark, root, store_root))


def dq_unique(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return quality.unique_violations(contracts.CHECKS, built_tables(spark, root, store_root))


def dq_not_null(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return quality.not_null_report(contracts.CHECKS, built_tables(spark, root, store_root))


def dq_relationships(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    return quality.orphan_report(contracts.CHECKS, built_tables(spark, root, store_root))


def gate(report: DataFrame) -> None:
    """Raise ContractError when any contract in ``report`` failed."""
    bad = report.where(~F.col("passed")).collect()
    if bad:
        detail = ", ".join(f"{r['table_name']}.{r['column_name']} {r['rule']} ({r['failures']})"
                           for r in bad)
        raise quality.ContractError(f"contracts failed: {detail}")


def row_counts(store: TableStore) -> str:
    """Rows of each table that this job wrote, as JSON."""
    return json.dumps({name: seen["rows"] for name, seen in store.measured.items()}, sort_keys=True)


def write_sales(store: TableStore, snapshot: DataFrame, seed: DataFrame) \
        -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Write, without publishing, the sales snapshot, the seed and the sales marts.

    Returns the written tables and their folders; the store has measured their rows.
    """
    steps: dict[str, Builder] = {
        "vgsales": lambda t: snapshot,
        "platform_seed": lambda t: seed,
        "stg_sales": lambda t: sales.stage_sales(t["vgsales"]),
        "dim_genre": lambda t: sales.dim_genre(t["stg_sales"]),
        "dim_publisher": lambda t: sales.dim_publisher(t["stg_sales"]),
        "dim_platform": lambda t: sales.dim_platform(t["stg_sales"], t["platform_seed"]),
        "fct_sales": lambda t: sales.fact_sales(t["stg_sales"], t["platform_seed"]),
    }
    depends = dict(WRITE_DEPENDS, vgsales=[], stg_sales=["vgsales"])
    return write_in_levels(store.spark, store, steps, depends)


def load_sales(store: TableStore, snapshot: DataFrame, seed: DataFrame) -> DataFrame:
    """Replace all sales tables of ``store`` by those of ``snapshot``; return the fact."""
    built, folders = write_sales(store, snapshot, seed)
    gate(quality.evaluate(contracts.checks_for(contracts.SALES_TABLES), built, store.measured))
    store.publish(folders, row_counts(store))
    return store.read("fct_sales")


def sales_load_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load the sales snapshot and seed, rebuild the sales marts, check, publish.

    The raw sales table is replaced, never appended. If any sales contract
    fails the job raises before publishing, and the previously published
    tables stay current. Returns the published sales fact.
    """
    store = _store(spark, store_root, "sales-job")
    return load_sales(store, tables.sales_rows(spark, root), tables.platform_lookup(spark, root))
