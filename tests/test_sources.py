"""CSV snapshot reader and the catalogue API data source on made-up inputs."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ludoscope.sources import api
from ludoscope.sources.csv_snapshot import MissingColumnError, read_sales_csv
from ludoscope.sources.tables import SALES_COLUMNS

# Made-up snapshot lines: quoted text keeps commas, doubled quotes, edge
# spaces, tabs and accents; unquoted N/A is null.
HEADER = list(reversed(SALES_COLUMNS))


def _line(values: dict) -> str:
    out = []
    for c in HEADER:
        v = values.get(c)
        out.append("N/A" if v is None else '"' + str(v).replace('"', '""') + '"')
    return ",".join(out)


def test_csv_binds_by_header_and_keeps_text(spark, tmp_path):
    rows = [
        {"NAME": ' Game, "The" Sequel\t', "PLATFORM": "SX2", "YEAR_OF_RELEASE": 2006.0,
         "GLOBAL_SALES": 1.25, "USER_SCORE": "tbd", "PUBLISHER": "Ñodra Soft"},
        {"NAME": "", "PLATFORM": None, "USER_SCORE": "7,5"},
        {"NAME": "N/A", "PLATFORM": None},  # a title that reads like the null token
    ]
    path = tmp_path / "snapshot.csv"
    path.write_text("\n".join([",".join(HEADER)] + [_line(r) for r in rows]) + "\n", encoding="utf-8")
    got = read_sales_csv(spark, str(path)).collect()
    assert [tuple(r.asDict()) for r in got][0] == tuple(SALES_COLUMNS)
    first, second, third = got
    assert third["NAME"] == "N/A" and third["PLATFORM"] is None
    assert first["NAME"] == ' Game, "The" Sequel\t'
    assert first["YEAR_OF_RELEASE"] == 2006.0 and first["GLOBAL_SALES"] == 1.25
    assert first["PUBLISHER"] == "Ñodra Soft" and first["USER_SCORE"] == "tbd"
    assert first["GENRE"] is None
    assert second["NAME"] == "" and second["PLATFORM"] is None and second["USER_SCORE"] == "7,5"


def test_csv_missing_header_fails(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text('NAME,PLATFORM\n"a","b"\n', encoding="utf-8")
    with pytest.raises(MissingColumnError):
        read_sales_csv(spark, str(path))


def test_api_fetch_sends_the_page_request_and_keeps_errors(monkeypatch):
    import io
    import urllib.error
    from urllib.parse import parse_qs, urlsplit
    from ludoscope.sources import api
    asked = []

    class Response(io.BytesIO):
        status = 200

    def open_url(url, timeout):
        asked.append((url, timeout))
        if "page=2" in url:
            raise urllib.error.HTTPError(url, 403, "Forbidden", {}, io.BytesIO(b"no"))
        return Response(b'{"results": []}')

    monkeypatch.setattr(api.urllib.request, "urlopen", open_url)
    options = {"url": "https://catalog.example.test/games", "key": "made-up"}
    good, bad = api._fetch(options, 7, 1), api._fetch(options, 7, 2)
    assert (good[0], good[1], good[3], good[4]) == (7, 1, 200, '{"results": []}')
    assert (bad[1], bad[3], bad[4]) == (2, 403, "no")
    assert parse_qs(urlsplit(asked[0][0]).query) == {
        "page": ["1"], "page_size": ["40"], "ordering": ["-rating"], "key": ["made-up"]}
    assert asked[0][1] == float(api.TIMEOUT_SECONDS)


def test_api_source_splits_runs_into_page_ranges():
    ranges = api.CatalogApiReader({"run_ids": "7,8", "last_page": "10", "partitions": "4"}).partitions()
    assert [(r.run_id, r.first, r.last) for r in ranges] == [(7, 1, 5), (7, 6, 10), (8, 1, 5), (8, 6, 10)]


def test_api_source_reads_through_spark(spark, tmp_path):
    # Files stand in for the service: each is named like the end of its request.
    for page in (1, 2, 3):
        (tmp_path / f"games?page={page}&page_size=40&ordering=-rating").write_text(f"page {page}")
    fetched = api.fetch_pages(spark, url=f"file://{tmp_path}/games", run_id=7, last_page=4, partitions=2)
    assert fetched.rdd.getNumPartitions() == 2
    rows = {r["page"]: r for r in fetched.collect()}
    assert [rows[p]["body"] for p in (1, 2, 3)] == ["page 1", "page 2", "page 3"]
    assert rows[4]["status"] == 0 and rows[4]["run_id"] == 7
