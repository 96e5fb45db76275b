"""Contract checks catch planted violations; jobs gate publishing on them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ludoscope.operators import quality
from ludoscope.operators.quality import NOT_NULL, RELATIONSHIPS, UNIQUE, Check
from ludoscope.plans import contracts, jobs
from ludoscope.sinks.store import TableStore
from tests.conftest import data_dir


def test_each_rule_catches_its_violation(spark):
    child = spark.createDataFrame([("a", "x"), ("a", None), ("b", "y"), (None, "z"), (None, "z")],
                                  "k string, fk string")
    parent = spark.createDataFrame([("x",), ("y",)], "pk string")
    checks = [Check("child", "k", UNIQUE), Check("child", "k", NOT_NULL),
              Check("child", "fk", RELATIONSHIPS, "parent", "pk"), Check("child", "fk", NOT_NULL)]
    rep = {(r["column_name"], r["rule"]): (r["failures"], r["passed"]) for r in
           quality.evaluate(checks, {"child": child, "parent": parent}).collect()}
    assert rep == {("k", "unique"): (1, False), ("k", "not_null"): (2, False),
                   ("fk", "relationships"): (2, False), ("fk", "not_null"): (1, False)}
    orphans = quality.orphan_report(checks, {"child": child, "parent": parent}).collect()
    assert [(r["value"], r["rows"]) for r in orphans] == [("z", 2)]
    dups = quality.unique_violations(checks, {"child": child}).collect()
    assert [(r["value"], r["occurrences"]) for r in dups] == [("a", 2)]


def test_repeated_values_keep_their_text(spark):
    values = ["0aff", "0AFF", "0afF", "aff", "12", "", "x", " 12", "é", "0"]
    table = spark.createDataFrame([(v,) for v in values * 2 + ["once", "0a", None, None]], "k string")
    found = quality.unique_violations([Check("t", "k", UNIQUE)], {"t": table}).collect()
    assert sorted((r["value"], r["occurrences"]) for r in found) == sorted((v, 2) for v in values)


def test_breaking_values_sum_up_to_the_report(spark):
    child = spark.createDataFrame([("a", "x"), ("a", None), ("b", "y"), ("b", "w"), ("b", "z"), (None, "z")],
                                  "k string, fk string")
    built = {"child": child, "parent": spark.createDataFrame([("x",), ("y",)], "pk string")}
    checks = [Check("child", "k", UNIQUE), Check("child", "k", NOT_NULL), Check("parent", "pk", UNIQUE),
              Check("child", "fk", RELATIONSHIPS, "parent", "pk"), Check("parent", "pk", NOT_NULL)]
    want = quality.evaluate(checks, built)
    got = quality.summary(checks, quality.breaking_values(checks, built))
    assert got.dtypes == want.dtypes
    assert sorted(got.collect()) == sorted(want.collect())


def test_there_are_38_declarations():
    assert len(contracts.CHECKS) == 38
    assert sum(c.rule == UNIQUE for c in contracts.CHECKS) == 11
    assert sum(c.rule == NOT_NULL for c in contracts.CHECKS) == 22
    assert contracts.ancestors("fct_enriched") >= {"stg_sales", "stg_catalog", "platform_seed"}


def test_full_build_publishes_only_passing_lineages(spark, tmp_path):
    store_root = f"file://{tmp_path}/marts"
    summary = {r["table_name"]: r for r in jobs.full_build(spark, data_dir("sf0.001"), store_root).collect()}
    assert len(summary) == 9
    store = TableStore(spark, store_root)
    for name, r in summary.items():
        own_and_ancestors_ok = r["failed_checks"] == 0 and all(
            summary[a]["failed_checks"] == 0 for a in contracts.ancestors(name))
        assert r["published"] == own_and_ancestors_ok
        assert (store.read(name) is not None) == r["published"]
        if r["published"]:
            assert store.read(name).count() == r["rows"]


def test_sales_job_raises_before_publishing_on_failure(spark, tmp_path, monkeypatch):
    store_root = f"file://{tmp_path}/sales"
    first = jobs.sales_load_job(spark, data_dir("sf0.001"), store_root)
    rows = first.count()
    # A planted contract failure: every staged game name becomes null.
    from ludoscope.plans import sales
    real = sales.stage_sales
    monkeypatch.setattr(sales, "stage_sales", lambda raw: real(raw).withColumn("game_name", F.lit(None).cast("string")))
    with pytest.raises(quality.ContractError):
        jobs.sales_load_job(spark, data_dir("sf0.001"), store_root)
    assert TableStore(spark, store_root).read("fct_sales").count() == rows


def test_sales_job_twice_gives_the_same_tables(spark, tmp_path):
    from tests.conftest import normalise
    store_root = f"file://{tmp_path}/twice"
    first = normalise(jobs.sales_load_job(spark, data_dir("sf0.001"), store_root).collect())
    second = normalise(jobs.sales_load_job(spark, data_dir("sf0.001"), store_root).collect())
    assert first == second
    store = TableStore(spark, store_root)
    assert store.read("vgsales").count() == spark.read.parquet(
        f"{data_dir('sf0.001')}/sales_rows.parquet").count()   # replaced, not appended


def test_changes_of_breaking_values(spark):
    checks = [quality.Check("t", "id", "unique"), quality.Check("t", "id", "not_null"),
              quality.Check("t", "p", "relationships", "parent", "id")]

    def built(rows, parents):
        return {"t": spark.createDataFrame(rows, "id int, p string"),
                "parent": spark.createDataFrame([(p,) for p in parents], "id string")}
    before = built([(1, "a"), (1, "a"), (2, "x"), (None, None), (3, "b"), (3, "b")], ["a", "b"])
    after = built([(1, "a"), (1, "a"), (1, "b"), (2, "a"), (4, "b"), (3, None)], ["a"])
    got = {tuple(r) for r in quality.breaking_changes(checks, before, after).collect()}
    assert got == {("t", "id", "unique", "1", 2, 3, "kept"), ("t", "id", "unique", "3", 2, 0, "mended"),
                   ("t", "id", "not_null", None, 1, 0, "mended"), ("t", "p", "relationships", "x", 1, 0, "mended"),
                   ("t", "p", "relationships", "b", 0, 2, "new")}
