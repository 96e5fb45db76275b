"""Matches between facts stored by title."""

from __future__ import annotations

from ludoscope.functions import title_key
from ludoscope.plans import matching, sales
from ludoscope.plans.title_coverage import facts_by_title, platform_title_coverage
from ludoscope.sinks.buckets import save_in_buckets
from tests.test_sales import SCHEMA, SEED, row

SALES = "game_name string, platform_code string, release_year int, global_sales double"


def test_stored_facts_match_without_a_shuffle(spark):
    sold = spark.createDataFrame([
        ("Ore", "A", 2001, 1.5), (" ORE", "A", 2002, None), ("Ore", "B", None, 2.0), ("Tin", "B", 2000, 0.25),
        ("Zinc", "C", 2003, 4.0)], SALES)
    games = spark.createDataFrame([("ore ", 2001), ("Ore", 2005), ("Tin", None)], "game_name string, release_year int")
    stored = facts_by_title(sold, games, buckets=4)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = stored[0].join(stored[1], "title")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert sorted(tuple(r) for r in platform_title_coverage(*stored).collect()) == [
        ("A", 2, 2, 3, 1.5, 1.5), ("B", 2, 2, 0, 2.25, 2.25), ("C", 1, 0, 0, 4.0, 0.0)]


def test_lines_stored_by_title_are_staged_and_matched_without_a_shuffle(spark):
    # Made-up lines: a title's case and edge spaces differ, and one platform has several lines.
    raw = spark.createDataFrame([row("Ore", "PS3", 1.0), row(" Ore", "PS3", 2.0), row("ORE", "PS3", 3.0),
                                 row("Ore", "2600", None), row("Tin", " ", 1.0), row("Tin", "PS3", 4.0)], SCHEMA)
    seed = spark.createDataFrame(SEED, "platform_code string, platform_name string, manufacturer string")
    games = spark.createDataFrame([("ore ", 70, 3.5, 9, 4), ("Ore", 80, 4.5, 8, 5), ("Zinc", 1, 1.0, 1, 1)],
                                  "game_name string, metacritic_score int, user_rating double, ratings_count int, "
                                  "average_playtime_hours int")
    lines = save_in_buckets(raw.withColumn("title", title_key("NAME")), "lines", "title", 4, compression="zstd")
    by_title = save_in_buckets(games.withColumn("title", title_key("game_name")), "games", "title", 4)
    staged = sales.stage_sales(lines, ("title",))
    # The seed is only broadcast, which moves no staged row.
    found = matching.enrich(sales.fact_sales(staged, seed.hint("broadcast"), carry=("title",)), by_title.hint("merge"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
    assert sorted(staged.drop("title").collect()) == sorted(sales.stage_sales(raw).collect())
    want = matching.enrich(sales.fact_sales(sales.stage_sales(raw), seed), games).collect()
    assert len(want) == 6 and sorted(found.collect()) == sorted(want)
