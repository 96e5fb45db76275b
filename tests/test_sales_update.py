"""Applying a new sales snapshot equals loading it whole, and reports exactly what changed."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ludoscope.operators import quality
from ludoscope.plans import contracts, jobs, sales_update
from ludoscope.sinks.store import TableStore
from ludoscope.sources import tables
from tests.conftest import data_dir, normalise, odd_dir

TABLES = ["vgsales", *contracts.SALES_TABLES]


def contents(store):
    return {n: normalise(store.read(n).select(*sorted(store.read(n).columns)).collect()) for n in TABLES}


def line(spark, schema, **values):
    """One made-up sales line."""
    full = {"NAME": "Ore Run", "PLATFORM": "SX2", "NA_SALES": 1.0, "EU_SALES": 0.5, "JP_SALES": 0.0,
            "OTHER_SALES": 0.0, "GLOBAL_SALES": 1.5, **values}
    return spark.createDataFrame([tuple(full.get(f.name) for f in schema)], schema)


@pytest.fixture(scope="module")
def snapshots(spark):
    """Changed, lost, new and repeated lines, and nulls that trade places."""
    rows = tables.sales_rows(spark, data_dir("sf0.001"))
    schema = rows.schema
    part = F.pmod(F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in tables.SALES_COLUMNS]),
                  F.lit(20))
    swap = {"CRITIC_COUNT": None, "USER_COUNT": 5.0}
    old = rows.where(part != 0).unionByName(line(spark, schema, CRITIC_COUNT=5.0)) \
        .unionByName(line(spark, schema, NAME=" ", GENRE="Lost"))
    new = rows.where(part != 1).withColumn("EU_SALES", F.when(part != 2, F.col("EU_SALES"))) \
        .unionByName(rows.where(part == 3)).unionByName(line(spark, schema, **swap)) \
        .unionByName(line(spark, schema, NAME="Unheard Of", GENRE="Novelty", PUBLISHER="Nobody"))
    return old, new


@pytest.fixture(scope="module")
def seed(spark):
    return tables.platform_lookup(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def whole(spark, snapshots, seed, tmp_path_factory):
    stores = []
    for snapshot in snapshots:
        stores.append(TableStore(spark, f"file://{tmp_path_factory.mktemp('whole')}"))
        jobs.load_sales(stores[-1], snapshot, seed)
    return stores


def differing_titles(old, new):
    """{(title, platform): (old lines, new lines)} by comparing whole lines."""
    sides = []
    for snapshot in (old, new):
        groups = defaultdict(Counter)
        for r in snapshot.collect():
            name, platform = (r["NAME"] or "").strip(" "), (r["PLATFORM"] or "").strip(" ")
            if name and platform:
                groups[name, platform][tuple(map(str, r))] += 1
        sides.append(groups)
    return {k: (sides[0][k].total(), sides[1][k].total()) for k in {*sides[0], *sides[1]}
            if sides[0][k] != sides[1][k]}


def test_update_equals_whole_load(spark, snapshots, seed, whole, tmp_path):
    store = TableStore(spark, f"file://{tmp_path}")
    jobs.load_sales(store, snapshots[0], seed)
    report = sales_update.update_sales(store, snapshots[1], seed).collect()
    assert contents(store) == contents(whole[1])
    assert {(r[0], r[1]): (r[2], r[3]) for r in report} == differing_titles(*snapshots)
    facts = [{(r["game_name"], r["platform_code"]): tuple(map(str, r)) for r in s.read("fct_sales").collect()}
             for s in whole]
    for r in report:
        before, after = (f.get((r["game_name"], r["platform_code"])) for f in facts)
        want = "added" if before is None else "removed" if after is None else "same" if before == after else "changed"
        assert r["fact_change"] == want
    assert ("Ore Run", "SX2", 1, 1, "changed") in {tuple(r) for r in report}
    assert {r["fact_change"] for r in report} == {"added", "removed", "same", "changed"}

    folders = store.folders()
    assert sales_update.update_sales(store, snapshots[1], seed).count() == 0
    assert store.folders() == folders


def totals_of(fact, genres):
    """Every dashboard figure added up in plain Python."""
    names = {r["genre_id"]: r["genre_name"] for r in genres.collect()}
    out = defaultdict(lambda: [0, None])
    for r in fact.collect():
        genre, year = names.get(r["genre_id"]), r["release_year"]
        groups = [("total", None, None, "global_sales"), ("title", None, r["game_name"], "global_sales"),
                  ("genre", None, genre, "global_sales"), ("genre_year", year, genre, "global_sales"),
                  ("manufacturer", None, r["manufacturer"], "global_sales"),
                  ("platform_year", year, r["platform_code"], "global_sales"),
                  *[("region", None, n.upper(), f"{n}_sales") for n in ("na", "eu", "jp", "other")]]
        for *group, column in groups:
            entry = out[tuple(group)]
            entry[0] += 1
            if r[column] is not None:
                entry[1] = (entry[1] or Decimal(0)) + Decimal(str(r[column]))
    return {k: (n, None if total is None else float(total)) for k, (n, total) in out.items()}


def test_totals_follow_the_changed_rows(spark, snapshots, seed, whole, tmp_path):
    store = TableStore(spark, f"file://{tmp_path}")
    jobs.load_sales(store, snapshots[0], seed)
    before, after = (totals_of(s.read("fct_sales"), s.read("dim_genre")) for s in whole)

    def check(snapshot, seed, old, new):
        got = {tuple(r)[:3]: tuple(r)[3:] for r in sales_update.update_totals(store, snapshot, seed).collect()}
        want = {k: (old.get(k, (0, None))[0], new.get(k, (0, None))[0], old.get(k, (0, None))[1],
                    new.get(k, (0, None))[1]) for k in {*old, *new}}
        assert got == want
    check(snapshots[1], seed, before, after)
    folders = store.folders()
    check(snapshots[1], seed, after, after)
    assert store.folders() == folders
    # Another maker's name changes figures although no sales line differs.
    renamed = seed.withColumn("manufacturer", F.when(F.col("platform_code") == "SX2", "Made Up").otherwise(
        F.col("manufacturer")))
    new = jobs.sales.fact_sales(store.read("stg_sales"), renamed)
    check(snapshots[1], renamed, after, totals_of(new, store.read("dim_genre")))


def test_failed_contract_leaves_the_published_tables(spark, snapshots, seed, tmp_path, monkeypatch):
    store = TableStore(spark, f"file://{tmp_path}")
    jobs.load_sales(store, snapshots[0].limit(50), seed)
    folders, real = store.folders(), jobs.sales.dim_platform
    monkeypatch.setattr(jobs.sales, "dim_platform", lambda stg, seed: real(stg, seed).limit(1))
    with pytest.raises(quality.ContractError):
        sales_update.update_sales(store, snapshots[1], seed)
    assert store.folders() == folders


def test_odd_lines_are_compared_whole(spark):
    rows = tables.sales_rows(spark, odd_dir())
    other = rows.where(~F.col("NAME").eqNullSafe(rows.where("NAME IS NOT NULL").first()["NAME"])).unionByName(rows.limit(3))
    got = {(r[0], r[1]): (r[2], r[3]) for r in sales_update.changed_titles(rows, other)
           .where("game_name IS NOT NULL").collect()}
    assert got == differing_titles(rows, other)


def test_stored_fact_is_not_read_to_write_the_new_one(spark, snapshots, seed, tmp_path, monkeypatch):
    store = TableStore(spark, f"file://{tmp_path}")
    jobs.load_sales(store, snapshots[0].limit(50), seed)
    before, inputs, write = set(store.read("fct_sales").inputFiles()), {}, store.write

    def noted(name, df, *more):
        inputs[name] = set(df.inputFiles())
        return write(name, df, *more)
    monkeypatch.setattr(store, "write", noted)
    sales_update.update_sales(store, snapshots[1].limit(50), seed)
    assert inputs["fct_sales"] and not inputs["fct_sales"] & before
