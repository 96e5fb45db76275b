"""Physical plans: group limits before shuffles, pushed filters, no pair joins."""

from __future__ import annotations

import pytest

from ludoscope.plans import catalog, history, matching, reports, sales
from tests.conftest import data_dir

PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("build", [
    sales.stg_sales, sales.fct_sales, catalog.games_merge, catalog.fct_catalog,
    matching.fct_enriched, matching.match_coverage_query, reports.report_genre_share,
    reports.report_platform_dominance, reports.publisher_genre_concentration_query,
    history.catalog_version_history, history.late_updates_query,
])
def test_no_pair_joins(spark, capsys, build):
    text = plan_text(build(spark, data_dir("sf0.01")), capsys)
    assert not any(p in text for p in PAIR_JOINS)


def test_dedup_limits_each_key_before_the_shuffle(spark, capsys):
    text = plan_text(sales.stg_sales(spark, data_dir("sf0.01")), capsys)
    before_shuffle = text.split("Exchange", 1)[1]
    assert "WindowGroupLimit" in before_shuffle
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_load_time_filter_reaches_the_scan(spark, capsys):
    text = plan_text(history.catalog_as_of(spark, data_dir("sf0.01")), capsys)
    assert "PushedFilters: [IsNotNull(loaded_at), LessThanOrEqual(loaded_at" in text


def test_scans_read_only_needed_columns(spark, capsys):
    text = plan_text(history.load_metrics_query(spark, data_dir("sf0.01")), capsys)
    assert "ReadSchema: struct<id:bigint,load_id:bigint,loaded_at:timestamp>" in text
