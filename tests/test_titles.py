"""Title families, the title crosswalk and fetching whole paging runs, worked by hand."""

from __future__ import annotations

import json

from ludoscope.plans import titles
from ludoscope.sources import crawl


def test_title_family(spark):
    names = {"Star Forge": "star forge", "Star Forge II: Dawn": "star forge",
             "Star Forge 4 Deluxe Edition": "star forge", "Star-Forge - Gold": "starforge",
             "(2) Rivals: Dawn": "2 rivals", "1942": "1942", "7 2": "7", "Édition": "édition", "???": "", "X": "x",
             ": Lost, Found": "lost"}
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r[0]: r[1] for r in df.select("name", titles.title_family("name")).collect()}
    assert got == names


def test_family_sales(spark):
    rows = [("Ore", 1.0, 0.5, 0.0, 0.0), ("Ore II", 0.5, 0.0, 0.0, 0.0), ("Ore II", 1.0, 0.0, 0.0, 0.0),
            ("Tin", None, 0.0, 0.0, 0.0), ("Zinc", 1.0, 0.0, 0.0, 0.0)]
    stg = spark.createDataFrame(rows, "game_name string, na_sales double, eu_sales double, "
                                      "jp_sales double, other_sales double")
    got = {r["family"]: (r["titles"], r["sales"], r["pct"]) for r in titles.family_sales(stg).collect()}
    assert got == {"ore": (2, 3.0, 75.0), "tin": (1, None, None), "zinc": (1, 1.0, 25.0)}


def test_sequels_against_the_instalment_before(spark):
    rows = [("Ore", 2000, 1.0), ("ORE", 1999, 1.0), ("Ore II", 2003, 3.0), ("Ore III", 2003, None),
            ("Ore IV", 2005, None), ("Ore V", 2006, 4.0), ("Tin", 2000, 1.0), ("Tin 2", None, 9.0),
            ("???", 2000, 1.0), ("!!!", 2001, 1.0), ("Zinc", 2000, 0.0), ("Zinc 2", 2001, 1.0)]
    stg = spark.createDataFrame([(n, y, s, 0.0, 0.0, 0.0) for n, y, s in rows],
                                "game_name string, release_year int, na_sales double, eu_sales double, "
                                "jp_sales double, other_sales double")
    got = sorted(tuple(r) for r in titles.sequel_changes(stg).collect())
    assert got == [("ore", 2003, 2, 3.0, 1999, 2.0, 50.0), ("ore", 2005, 1, None, 2003, 3.0, None),
                   ("ore", 2006, 1, 4.0, 2005, None, None), ("zinc", 2001, 1, 1.0, 2000, 0.0, None)]


def test_crosswalk(spark):
    stg = spark.createDataFrame([("Iron Vale", 2001), ("Iron Vale", 1999), ("Copper Hall", 2005),
                                 ("Silver Gate", 2005), ("Lead!Mine", None), ("Golden Mile", 2000)],
                                "game_name string, release_year int")
    games = spark.createDataFrame(
        [("a", "iron vale ", 2010, 5), ("b", "IRON VALE", 2000, 1), ("c", "Iron Vales", 1999, 9),
         ("d", "Coper Hall", 2006, 1), ("e", "Copper-Hall", 2008, 1), ("f", "Silvr Gat", 2005, 1),
         ("g", "Silver-Gate", 2004, 1), ("h", "Lead Mine", 2000, 1), ("i", "Golden Mule", 2003, 1)],
        "game_id string, game_name string, release_year int, ratings_count bigint")
    got = {r[0]: tuple(r)[1:] for r in titles.title_crosswalk(stg, games).collect()}
    nothing = (None, None, "none", None)
    assert got == {"Iron Vale": ("b", "IRON VALE", "exact", 0),          # the nearest year
                   "Copper Hall": ("d", "Coper Hall", "near", 1),        # e is three years off
                   "Silver Gate": ("g", "Silver-Gate", "near", 1),       # fewer edits than f
                   "Lead!Mine": nothing, "Golden Mile": nothing}


def page(n, more=True):
    return 200, json.dumps({"results": [{}] * n, "next": "more" if more else None})


def requests(answers):
    """(page, attempt, status, records, outcome) when pages answer as listed."""
    left = {k: list(v) for k, v in answers.items()}

    def send(number, query):
        assert query == f"page={number}&page_size=40&ordering=-rating"
        return left[number].pop(0) if left.get(number) else (404, None)
    return [(r[1], r[2], r[4], r[5], r[6]) for r in crawl.fetch_run(3, send)]


def test_run_repeats_passing_failures_and_stops_at_the_end():
    assert requests({1: [(429, None), (200, "[]"), page(2)], 2: [page(1, more=False)], 3: [page(5)]}) == [
        (1, 1, 429, 0, "again"), (1, 2, 200, 0, "again"), (1, 3, 200, 2, "read"), (2, 1, 200, 1, "read")]
    assert requests({1: [page(0)]}) == [(1, 1, 200, 0, "read")]
    assert requests({1: [page(3)]}) == [(1, 1, 200, 3, "read"), (2, 1, 404, 0, "failed")]
    assert requests({1: [(503, None)] * 9})[-1] == (1, 5, 503, 0, "failed")
    assert len(requests({n: [page(1)] for n in range(1, 400)})) == 250


def test_runs_are_fetched_side_by_side_and_the_key_is_not_logged(spark, caplog):
    def connect(run):
        return lambda number, query: page(1, more=False) if run["run_id"].iloc[0] == 1 else (403, None)
    runs = spark.createDataFrame([(1,), (2,)], "run_id bigint")
    log = {r["run_id"]: r["status"] for r in crawl.fetch_runs(runs, connect).collect()}
    assert log == {1: 200, 2: 403}
    assert "[2]" in caplog.text


def test_http_requests_carry_the_key(monkeypatch):
    asked = []

    def refuse(url, timeout):
        asked.append((url, timeout))
        raise TimeoutError
    monkeypatch.setattr(crawl.urllib.request, "urlopen", refuse)
    send = crawl.http_sender("https://catalog.example.test/games", "made-up")(None)
    log = list(crawl.fetch_run(1, send))
    assert len(log) == 5 and asked[0] == (
        "https://catalog.example.test/games?page=1&page_size=40&ordering=-rating&key=made-up", 30)
    assert not any("made-up" in str(row) for row in log)
