"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
import hashlib

from ludoscope.functions import (is_blank, is_not_blank, parse_date, parse_instant,
                                 plain_decimal, round_to_int, surrogate_key, title_key,
                                 trim_spaces)
from ludoscope.functions.text import loose_title


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_trim_removes_only_spaces(spark):
    got = _one(spark, trim_spaces("v"), ["  a b  ", "\ta\t", " a ", None, "   "])
    assert got == ["a b", "\ta\t", " a ", None, ""]


def test_blank(spark):
    values = ["", "   ", None, "x", "\t"]
    assert _one(spark, is_blank("v"), values) == [True, True, True, False, False]
    assert _one(spark, is_not_blank("v"), values) == [False, False, False, True, True]


def test_round_to_int_half_away_from_zero(spark):
    got = _one(spark, round_to_int("v"), [79.6, 2.5, -2.5, 2006.0, float("nan"), None, 1e12],
               "v double")
    assert got == [80, 3, -3, 2006, None, None, None]


def test_plain_decimal(spark):
    got = _one(spark, plain_decimal("v"), ["7.5", " 8 ", "tbd", "7,5", "NaN", "", None, "1e3"])
    assert got == [7.5, 8.0, None, None, None, None, None, None]


def test_parse_instant_and_date(spark):
    got = _one(spark, parse_instant("v"), ["2023-03-03T18:17:47+02:00", "2023-03-18T17:03:31.951314Z",
                                           "garbage", None])
    assert got[0] == dt.datetime(2023, 3, 3, 16, 17, 47)
    assert got[1] == dt.datetime(2023, 3, 18, 17, 3, 31, 951314)
    assert got[2:] == [None, None]
    assert _one(spark, parse_date("v"), ["2016-05-13", "2023-02-30", "", None]) == \
        [dt.date(2016, 5, 13), None, None, None]


def test_surrogate_key_is_md5_of_dash_joined_text(spark):
    df = spark.createDataFrame([("Game A", "PS3"), (" A-B", "C")], "n string, p string")
    got = [r[0] for r in df.select(surrogate_key("n", "p")).collect()]
    assert got == [hashlib.md5(b"Game A-PS3").hexdigest(), hashlib.md5(" A-B-C".encode()).hexdigest()]
    one = [r[0] for r in df.select(surrogate_key("n")).collect()]
    assert one[0] == hashlib.md5(b"Game A").hexdigest()


def test_title_keys(spark):
    assert _one(spark, title_key("v"), ["  DOOM ", "İsland", "Café"]) == \
        ["doom", "i̇sland", "café"]
    assert _one(spark, loose_title("v"), ["The  Legend: of-Zelda! ", "İsland 2"]) == \
        ["the legend ofzelda", "island 2"]
