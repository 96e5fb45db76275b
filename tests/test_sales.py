"""Sales staging and fact on small hand-built snapshots (made-up rows)."""

from __future__ import annotations

import hashlib

import pytest

from ludoscope.plans import reports, sales
from ludoscope.sources.tables import SALES_COLUMNS

SCHEMA = ("NAME string, PLATFORM string, YEAR_OF_RELEASE double, GENRE string, PUBLISHER string, "
          "NA_SALES double, EU_SALES double, JP_SALES double, OTHER_SALES double, "
          "GLOBAL_SALES double, CRITIC_SCORE double, CRITIC_COUNT double, USER_SCORE string, "
          "USER_COUNT double, DEVELOPER string, RATING string")


def row(name, platform, gs, **kw):
    base = dict(NAME=name, PLATFORM=platform, YEAR_OF_RELEASE=2010.0, GENRE="Action",
                PUBLISHER="Pub X", NA_SALES=1.0, EU_SALES=0.5, JP_SALES=0.2, OTHER_SALES=0.1,
                GLOBAL_SALES=gs, CRITIC_SCORE=80.0, CRITIC_COUNT=50.0, USER_SCORE="7.5",
                USER_COUNT=200.0, DEVELOPER="Dev Y", RATING="M")
    base.update(kw)
    return tuple(base[c] for c in SALES_COLUMNS)


SEED = [("PS3", "PlayStation 3", "Sony"), ("2600", "Atari 2600", "Atari")]


@pytest.fixture
def seed(spark):
    return spark.createDataFrame(SEED, "platform_code string, platform_name string, manufacturer string")


def test_repeated_rows_dedup_to_one_with_known_key(spark):
    raw = spark.createDataFrame([row("Game A", "PS3", 1.8)] * 5, SCHEMA)
    out = sales.stage_sales(raw).collect()
    assert len(out) == 1
    assert out[0]["game_platform_id"] == "8ac487f0f8b732316847e1c83813d2dd"
    assert out[0]["game_id"] == hashlib.md5(b"Game A").hexdigest()


def test_best_row_wins_and_keys_hash_the_raw_title(spark):
    raw = spark.createDataFrame([row("A", "PS3", 1.0), row(" A", "PS3", 2.0)], SCHEMA)
    out = sales.stage_sales(raw).collect()
    assert len(out) == 1 and out[0]["game_name"] == "A"
    assert out[0]["game_platform_id"] == hashlib.md5(b" A-PS3").hexdigest()


def test_null_sales_lose_to_zero(spark):
    raw = spark.createDataFrame([row("B", "PS3", None, RATING="T"), row("B", "PS3", 0.0, RATING="E")], SCHEMA)
    assert sales.stage_sales(raw).collect()[0]["esrb_rating"] == "E"


def test_ties_have_the_same_winner_under_any_partitioning(spark):
    rows = [row("C", "PS3", 1.0, DEVELOPER=f"dev{i}") for i in range(20)]
    raw = spark.createDataFrame(rows, SCHEMA)
    winners = {sales.stage_sales(raw.repartition(n)).collect()[0]["developer"] for n in (1, 3, 7)}
    assert winners == {"dev0"}


def test_blank_titles_and_platforms_drop(spark):
    raw = spark.createDataFrame([row(None, "PS3", 1.0), row("   ", "PS3", 1.0), row("D", "", 1.0),
                                 row("D", None, 1.0), row("\tD", "PS3", 1.0)], SCHEMA)
    out = sales.stage_sales(raw).collect()
    assert [r["game_name"] for r in out] == ["\tD"]


def test_casts_and_odd_values(spark):
    raw = spark.createDataFrame([row("E", "PS3", 1.0, YEAR_OF_RELEASE=2006.0, USER_SCORE="tbd",
                                     CRITIC_SCORE=79.6, GENRE="  Puzzle ", PUBLISHER="")], SCHEMA)
    r = sales.stage_sales(raw).collect()[0]
    assert (r["release_year"], r["user_score"], r["critic_score"], r["genre"], r["publisher"]) == \
        (2006, None, 80, "Puzzle", "")


def test_fact_resolves_dimensions_and_recomputes_total(spark, seed):
    raw = spark.createDataFrame([
        row("F", "PS3", 9.9, NA_SALES=0.07, EU_SALES=0.01, JP_SALES=0.0, OTHER_SALES=0.02),
        row("G", "ZZZ", 1.0, OTHER_SALES=None, GENRE=""),
        row("H", "2600", 1.0, PUBLISHER=None),
    ], SCHEMA)
    stg = sales.stage_sales(raw)
    fct = {r["game_name"]: r for r in sales.fact_sales(stg, seed).collect()}
    assert fct["F"]["global_sales"] == 0.1
    assert fct["F"]["manufacturer"] == "Sony"
    assert fct["F"]["genre_id"] == hashlib.md5(b"Action").hexdigest()
    assert fct["G"]["global_sales"] is None and fct["G"]["genre_id"] is None
    assert fct["G"]["platform_code"] == "ZZZ" and fct["G"]["platform_name"] is None
    assert fct["H"]["publisher_id"] is None
    dims = {r["genre_name"]: r["genre_id"] for r in sales.dim_genre(stg).collect()}
    assert dims == {"Action": hashlib.md5(b"Action").hexdigest()}
    assert {r["platform_code"] for r in sales.dim_platform(stg, seed).collect()} == {"PS3", "ZZZ", "2600"}


def test_fact_keeps_staged_row_count(spark):
    from tests.conftest import data_dir
    root = data_dir("sf0.01")
    assert sales.fct_sales(spark, root).count() == sales.stg_sales(spark, root).count()


def test_reports_edge_rules(spark, seed):
    raw = spark.createDataFrame([
        row("A", "PS3", 0.0, NA_SALES=0.0, EU_SALES=0.0, JP_SALES=0.0, OTHER_SALES=0.0, YEAR_OF_RELEASE=2001.0),
        row("B", "2600", 0.0, NA_SALES=None, YEAR_OF_RELEASE=2001.0),
        row("C", "PS3", 0.0, YEAR_OF_RELEASE=2003.0),
    ], SCHEMA)
    stg = sales.stage_sales(raw)
    fct = sales.fact_sales(stg, seed)
    dom = {(r["release_year"], r["platform_code"]): r for r in reports.platform_dominance(fct).collect()}
    assert dom[(2001, "PS3")]["pct"] is None            # the year's whole is 0
    assert dom[(2001, "PS3")]["rank"] == 1 and dom[(2001, "2600")]["rank"] == 2  # null sales rank last
    roll = {(r["platform_code"], r["release_year"]): r["rolling_3y"]
            for r in reports.platform_rolling_sales(fct).collect()}
    assert roll[("PS3", 2003)] == pytest.approx(1.8)     # 2001 (0) + 2002 (absent) + 2003
    niche = reports.niche_share(fct, []).collect()[0]
    assert niche["niche_sales"] is None
    assert reports.niche_share(fct, ["Action"]).collect()[0]["pct"] == pytest.approx(100.0)


def test_score_bands(spark):
    rows = [(None, 1.0), (10, 2.0), (49, 3.0), (50, 4.0), (59, 5.0), (95, 6.0), (100, None)]
    enriched = spark.createDataFrame(rows, "metacritic_score bigint, global_sales double")
    got = {r["score_band"]: (r["band_start"], r["rows"], r["sales"])
           for r in reports.score_band_sales(enriched).collect()}
    assert got == {None: (None, 1, 1.0), "10-19": (10, 1, 2.0), "40-49": (40, 1, 3.0), "50-59": (50, 2, 9.0),
                   "90-100": (90, 2, 6.0)}
