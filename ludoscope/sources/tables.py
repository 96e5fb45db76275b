"""Raw tables as the loading jobs receive them.

Each raw input lives as one Parquet dataset named after the table below a
root folder. Readers return lazy DataFrames so Catalyst can prune columns
and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES_ROWS = "sales_rows"
SERIES_ROWS = "series_rows"
GAME_RECORDS = "game_records"
API_PAGES = "api_pages"
PLATFORM_LOOKUP = "platform_lookup"

# The sales snapshot's 16 columns, in file order.
SALES_COLUMNS = [
    "NAME", "PLATFORM", "YEAR_OF_RELEASE", "GENRE", "PUBLISHER",
    "NA_SALES", "EU_SALES", "JP_SALES", "OTHER_SALES", "GLOBAL_SALES",
    "CRITIC_SCORE", "CRITIC_COUNT", "USER_SCORE", "USER_COUNT",
    "DEVELOPER", "RATING",
]
SALES_TEXT_COLUMNS = ["NAME", "PLATFORM", "GENRE", "PUBLISHER", "USER_SCORE",
                      "DEVELOPER", "RATING"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` below ``root``."""
    return spark.read.parquet(table_path(root, name))


def sales_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SALES_ROWS)


def series_rows(spark: SparkSession, root: str) -> DataFrame:
    """The second sales delivery, same columns as ``sales_rows``."""
    return read_table(spark, root, SERIES_ROWS)


def game_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, GAME_RECORDS)


def api_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, API_PAGES)


def platform_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The platform seed with every column as text."""
    df = read_table(spark, root, PLATFORM_LOOKUP)
    return df.select(*[df[c].cast("string").alias(c)
                       for c in ("platform_code", "platform_name", "manufacturer")])
