"""Updates of the published catalogue equal a full build and read only new runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ludoscope.operators import quality
from ludoscope.plans import jobs, warehouse
from ludoscope.sinks.store import TableStore
from ludoscope.sources import tables
from tests.conftest import data_dir, normalise

TABLES = ["games", "games__genres", "games__platforms", "stg_catalog", "fct_catalog",
          "paging_runs", "api_pages_quarantine"]


def contents(store):
    return {n: normalise(store.read(n).select(*sorted(store.read(n).columns)).collect()) for n in TABLES}


@pytest.fixture(scope="module")
def landed(spark):
    return tables.api_pages(spark, data_dir("sf0.01"))


def test_warehouse_publishes_all_tables_or_none(spark, tmp_path, monkeypatch):
    root, place = data_dir("sf0.01"), f"file://{tmp_path}"
    fact = warehouse.warehouse_refresh(spark, root, place)
    assert fact.count() == fact.select("game_name", "platform_code").distinct().count() > 0
    store = TableStore(spark, place)
    folders = store.folders()
    real = jobs.sales.stage_sales
    monkeypatch.setattr(jobs.sales, "stage_sales",
                        lambda raw: real(raw).withColumn("game_name", F.lit(None).cast("string")))
    with pytest.raises(quality.ContractError):
        warehouse.warehouse_refresh(spark, root, place)
    assert folders == store.folders()


def test_stored_marts_are_checked_as_they_are(spark, tmp_path):
    place = f"file://{tmp_path}"
    built = jobs.built_tables(spark, data_dir("sf0.001"), place)
    store = TableStore(spark, place)
    genre = built["dim_genre"].orderBy("genre_name").first()
    fact = built["fct_sales"]
    one = fact.where(F.col("genre_id") == genre["genre_id"]).limit(1)
    # Made-up damage: a row stored twice, the copy without its name, and a lost genre.
    store.publish({
        "fct_sales": store.write("fct_sales", fact.unionByName(
            one.withColumn("game_name", F.lit(None).cast("string")))),
        "dim_genre": store.write("dim_genre", built["dim_genre"].where(F.col("genre_id") != genre["genre_id"]))})
    report = {(r["table_name"], r["column_name"], r["rule"]): r["failures"]
              for r in jobs.check_stored_marts(spark, store).collect()}
    assert len(report) == 28
    orphans = fact.where(F.col("genre_id") == genre["genre_id"]).count() + 1
    assert report["fct_sales", "game_platform_id", "unique"] == 1
    assert report["fct_sales", "game_name", "not_null"] == 1
    assert report["fct_sales", "genre_id", "relationships"] == orphans
    listed = {(r["table_name"], r["column_name"], r["rule"]): r["value"]
              for r in store.read("contract_violations").collect()}
    assert listed["fct_sales", "genre_id", "relationships"] == genre["genre_id"]
    # The contract queries read the same stored tables instead of building them.
    assert {(r[0], r[1]) for r in jobs.dq_unique(spark, "absent", place).collect()} >= \
        {("fct_sales", "game_platform_id")}
    assert ("fct_sales", "game_name", 1) in {tuple(r) for r in jobs.dq_not_null(spark, "absent", place).collect()}
    assert genre["genre_id"] in {r["value"] for r in jobs.dq_relationships(spark, "absent", place).collect()}
