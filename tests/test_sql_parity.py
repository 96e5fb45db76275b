"""Spark plans against independently written DuckDB SQL on the raw tables."""

from __future__ import annotations

import pytest

from ludoscope.plans import (
                              sales)
from tests.conftest import data_dir

RAW = ["sales_rows", "platform_lookup", "game_records", "api_pages"]


def test_sales_cube_and_affinity_equal_grouping_sets(spark):
    import duckdb
    from ludoscope.plans.reports import SalesMarts, publisher_platform_affinity, sales_cube
    fct = SalesMarts(spark, data_dir("sf0.001")).fct
    rows = fct.select("release_year", "genre_name", "manufacturer", "publisher_id", "publisher_name",
                      "na_sales", "eu_sales", "jp_sales", "other_sales", "global_sales").toPandas()
    con = duckdb.connect()
    con.register("fact", rows)
    con.execute("""CREATE VIEW long AS SELECT * FROM (SELECT row_number() OVER () AS id, * FROM fact)
        UNPIVOT INCLUDE NULLS (units FOR region IN (na_sales AS 'NA', eu_sales AS 'EU', jp_sales AS 'JP',
                                                    other_sales AS 'OTHER'))""")
    want = con.sql("""
        SELECT concat_ws(',', CASE WHEN grouping(release_year) = 0 THEN 'release_year' END,
                 CASE WHEN grouping(genre_name) = 0 THEN 'genre_name' END,
                 CASE WHEN grouping(manufacturer) = 0 THEN 'manufacturer' END,
                 CASE WHEN grouping(region) = 0 THEN 'region' END), release_year, genre_name, manufacturer,
               region, count(DISTINCT id), round(sum(units), 2)
        FROM long GROUP BY CUBE (release_year, genre_name, manufacturer, region)""").fetchall()

    def plain(found):
        return sorted(str(tuple(None if v is None or v != v else round(float(v), 2) if isinstance(v, (int, float))
                                else v for v in r)) for r in found)
    assert plain(sales_cube(fct).collect()) == plain(want)
    want = con.sql("""
        WITH per AS (SELECT publisher_name, manufacturer, sum(global_sales) AS sales FROM fact
                     WHERE publisher_id IS NOT NULL GROUP BY ALL)
        SELECT *, 100 * sales / nullif(sum(sales) OVER (PARTITION BY publisher_name), 0) FROM per""").fetchall()
    assert plain(publisher_platform_affinity(fct).collect()) == plain(want)
