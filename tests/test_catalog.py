"""Catalogue merge, staging and high-water-mark upserts.

Load batches here are made up for the tests; one test replays the real
game_records loads one by one as a brute-force check of the closed form.
"""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from ludoscope.operators.incremental import incremental_upsert
from ludoscope.plans import catalog, history
from ludoscope.sinks.store import TableStore
from ludoscope.sources import tables
from tests.conftest import data_dir, normalise, odd_dir

T0 = dt.datetime(2024, 1, 1)


def records(spark, rows):
    """Raw game_records rows from short tuples (id, load_id, hour, page, pos, updated, **fields)."""
    out = []
    for r in rows:
        gid, load, hour, page, pos, updated = r[:6]
        extra = r[6] if len(r) > 6 else {}
        out.append((gid, extra.get("name", f"Game {gid}"), f"game-{gid}", extra.get("released", "2010-01-02"),
                    extra.get("rating", 3.5), 5, extra.get("ratings_count", 10),
                    extra.get("metacritic", 80), extra.get("playtime", 10), updated,
                    extra.get("esrb", {"id": 1, "name": "Mature ", "slug": "m"}),
                    extra.get("genres", [{"id": 1, "name": "Action", "slug": "a"}]),
                    [{"platform": {"id": 1, "name": "PC", "slug": "pc"}}],
                    load, T0 + dt.timedelta(hours=hour), page, pos))
    schema = tables.game_records(spark, data_dir("sf0.01")).schema
    return spark.createDataFrame(out, schema)


def test_merge_latest_load_wins_and_within_load_latest_update(spark):
    recs = records(spark, [
        (1, 1, 0, 1, 0, "2023-01-01T00:00:00Z", {"name": "old"}),
        (1, 2, 1, 1, 0, "2023-01-01T00:00:00Z", {"name": "new"}),
        (2, 1, 0, 1, 0, "2023-05-01T00:00:00Z", {"name": "newest"}),
        (2, 1, 0, 3, 5, "2023-01-01T00:00:00Z", {"name": "later page"}),
        (3, 1, 0, 1, 0, None, {"name": "null update"}),
        (3, 1, 0, 1, 1, "bad", {"name": "bad update, later position"}),
        (4, 1, 0, 1, 0, "2023-01-01T00:00:00Z", {"genres": None, "esrb": None}),
    ])
    merged = {r["id"]: r for r in catalog.merge_loads(catalog.flatten_game_records(recs)).collect()}
    assert merged[1]["name"] == "new" and merged[1]["load_id"] == 2
    assert merged[2]["name"] == "newest"
    assert merged[3]["name"] == "bad update, later position"
    assert merged[4]["genres"] == [] and merged[4]["esrb_rating"] is None
    assert merged[1]["esrb_rating"] == "Mature "


def test_staging_filters_and_nulls(spark):
    rows = [(i, 1, 0, 1, i, "2023-01-01T00:00:00Z", f) for i, f in enumerate([
        {"metacritic": -1}, {"metacritic": 0}, {"metacritic": 100}, {"metacritic": 101},
        {"metacritic": None}, {"playtime": None}, {"playtime": -1}, {"playtime": 0},
        {"playtime": 1}, {"playtime": 8760}, {"playtime": 8761}, {"name": "   "}, {"name": None},
        {"released": "2023-02-30"}])]
    stg = catalog.stage_catalog(catalog.merge_loads(catalog.flatten_game_records(records(spark, rows))))
    got = {r["game_name"]: r for r in catalog.fact_catalog(stg).collect()}
    assert [got[f"Game {i}"]["metacritic_score"] for i in range(5)] == [None, 0, 100, None, None]
    assert all(f"Game {i}" not in got for i in (5, 6, 7))
    assert [got[f"Game {i}"]["average_playtime_hours"] for i in (8, 9, 10)] == [1, 8760, None]
    assert got["Game 13"]["release_date"] is None and got["Game 13"]["release_year"] is None
    assert got["Game 0"]["esrb_rating"] == "Mature"
    assert len(got) == 14 - 3 - 2


def test_children_follow_the_merged_row(spark):
    recs = records(spark, [
        (1, 1, 0, 1, 0, "2023-01-01T00:00:00Z", {"genres": [{"id": 1, "name": "A", "slug": "a"},
                                                            {"id": 2, "name": None, "slug": "b"}]}),
        (1, 2, 1, 1, 0, "2023-01-02T00:00:00Z", {"genres": []}),
        (2, 1, 0, 1, 1, "2023-01-01T00:00:00Z", {"genres": [{"id": 1, "name": "A", "slug": "a"},
                                                            {"id": 2, "name": None, "slug": "b"}]}),
    ])
    kids = catalog.child_rows(catalog.merge_loads(catalog.flatten_game_records(recs)))
    genres = sorted((r["parent_id"], r["list_idx"], r["value"])
                    for r in kids.where("list_name = 'genres'").collect())
    assert genres == [(2, 0, "A"), (2, 1, None)]


def test_incremental_upsert_rules(spark):
    target = spark.createDataFrame([("a", T0), ("b", T0)], "game_id string, updated_at timestamp")
    source = spark.createDataFrame([
        ("a", T0 + dt.timedelta(hours=1)), ("c", T0), ("d", T0 - dt.timedelta(hours=1)),
        ("e", None), ("f", T0 + dt.timedelta(hours=2))], "game_id string, updated_at timestamp")
    got = sorted((r[0], r[1]) for r in incremental_upsert(target, source, ["game_id"], "updated_at").collect())
    assert got == [("a", T0 + dt.timedelta(hours=1)), ("b", T0), ("f", T0 + dt.timedelta(hours=2))]
    empty = spark.createDataFrame([], "game_id string, updated_at timestamp")
    assert incremental_upsert(empty, source, ["game_id"], "updated_at").count() == 5


def test_as_of_and_history(spark):
    recs = records(spark, [
        (1, 1, 0, 1, 0, "2023-01-01T00:00:00Z", {"rating": 3.0}),
        (1, 2, 5, 1, 0, "2023-01-02T00:00:00Z", {"rating": 3.0}),
        (1, 3, 9, 1, 0, "2023-01-03T00:00:00Z", {"rating": 4.0}),
        (1, 4, 12, 1, 0, "2023-01-01T00:00:00Z", {"rating": 3.0}),
    ])
    flat = catalog.flatten_game_records(recs)
    assert history.as_of(flat, T0 + dt.timedelta(hours=6)).collect()[0]["load_id"] == 2
    versions = [(r["version"], r["rating"], r["is_current"]) for r in
                history.version_history(flat).orderBy("version").collect()]
    assert versions == [(1, 3.0, False), (2, 4.0, False), (3, 3.0, True)]
    late = history.late_updates(flat).collect()
    assert [(r["load_id"]) for r in late] == [4]


def test_version_history_equals_brute_force(spark):
    for root in (data_dir("sf0.01"), odd_dir()):
        flat = catalog.flatten_game_records(tables.game_records(spark, root))
        winners = {}
        for r in history.load_winners(flat).collect():
            winners.setdefault(r["id"], []).append(r)
        want = []
        for gid, ws in winners.items():
            ws.sort(key=lambda r: (r["loaded_at"], r["load_id"]))
            versions = []
            for w in ws:
                sig = tuple(w[c] for c in history.VERSION_FIELDS)
                if not versions or versions[-1][1] != sig:
                    versions.append((w["loaded_at"], sig))
            for i, (start, sig) in enumerate(versions):
                end = versions[i + 1][0] if i + 1 < len(versions) else None
                want.append((gid, i + 1, start, end, end is None, *sig))
        got = history.version_history(flat).collect()
        assert normalise(got) == normalise(want)


def test_rating_drift_between_loads(spark):
    recs = records(spark, [
        (1, 1, 0, 1, 0, "2023-01-01T00:00:00Z", {"rating": 4.0}),
        (1, 2, 1, 1, 0, "2023-01-02T00:00:00Z", {"rating": 1.5}),
        (1, 2, 1, 2, 0, "2023-01-01T00:00:00Z", {"rating": 9.0}),   # older change, loses
        (1, 3, 2, 1, 0, "2023-01-03T00:00:00Z", {"rating": None}),
        (2, 2, 1, 1, 1, "2023-01-02T00:00:00Z", {"rating": 3.0}),
    ])
    got = [(r["id"], r["load_id"], r["prev_rating"], r["rating"], r["change"])
           for r in history.rating_drift(catalog.flatten_game_records(recs)).orderBy("id", "load_id").collect()]
    assert got == [(1, 2, 4.0, 1.5, -2.5), (1, 3, 1.5, None, None)]


def test_merge_and_child_jobs_write_repeatable_tables(spark, tmp_path):
    from ludoscope.sinks.store import TableStore
    root = data_dir("sf0.001")
    store_root = f"file://{tmp_path}/games"
    first = normalise(catalog.games_merge_job(spark, root, store_root).collect())
    again = normalise(catalog.games_merge_job(spark, root, store_root).collect())
    assert first == again == normalise(catalog.games_merge(spark, root).collect())
    kids_root = f"file://{tmp_path}/kids"
    kids = catalog.child_tables_job(spark, root, kids_root)
    store = TableStore(spark, kids_root)
    assert {r[0] for r in store.read("games__genres").select("list_name").distinct().collect()} <= {"genres"}
    assert kids.count() == catalog.child_tables(spark, root).count()
