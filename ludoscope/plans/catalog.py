"""Catalogue side: merged games table, staging and the catalogue fact.

    game_records --games_merge--> games --stg_catalog--> fct_catalog
                                      \\--> child tables (genres, platforms)

A load run yields game records; the merged ``games`` table keeps, per id,
the record of the latest load (loads ordered by ``loaded_at``, then
``load_id``). Inside one load the record with the latest ``updated``
instant wins, then the greatest (page, position). Because "latest wins" is
a maximum, the merge over any number of loads is one aggregation by id,
combined map-side before the shuffle, so hot ids stay cheap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.functions import (esrb_name, genre_names, parse_date,
                                 parse_instant, platform_names, surrogate_key,
                                 trim_spaces)
from ludoscope.operators.pick import last_per_key
from ludoscope.sinks.merge import MergedTable
from ludoscope.sources import tables

# The 13 fields of a flattened catalogue record.
RECORD_FIELDS = [
    "id", "name", "slug", "released", "rating", "rating_top", "ratings_count",
    "metacritic", "playtime", "updated", "esrb_rating", "genres", "platforms",
]

GAMES_COLUMNS = RECORD_FIELDS + ["load_id"]

STG_CATALOG_COLUMNS = [
    "game_id", "game_name", "game_slug", "esrb_rating", "release_date",
    "metacritic_score", "user_rating", "max_user_rating", "ratings_count",
    "average_playtime_hours", "updated_at",
]

FCT_CATALOG_COLUMNS = [
    "game_id", "game_name", "game_slug", "esrb_rating", "release_date",
    "release_year", "metacritic_score", "user_rating", "max_user_rating",
    "ratings_count", "average_playtime_hours", "updated_at",
]

MAX_PLAYTIME_HOURS = 8760  # hours in a year; longer averages are not credible


def flatten_game_records(records: DataFrame) -> DataFrame:
    """The 13-field record plus the load columns, nested fields reduced to names."""
    return records.select(
        "id", "name", "slug", "released", "rating", "rating_top",
        "ratings_count", "metacritic", "playtime", "updated",
        esrb_name("esrb_rating").alias("esrb_rating"),
        genre_names("genres").alias("genres"),
        platform_names("parent_platforms").alias("platforms"),
        "load_id", "loaded_at", "page", "position",
    )


def merge_loads(flat: DataFrame) -> DataFrame:
    """Merged games: per id, the winning record of the latest load containing it.

    ``flat`` holds flattened records with ``load_id``, ``loaded_at``, ``page``
    and ``position``. The winner has the greatest (loaded_at, load_id), then
    the latest ``updated`` instant (unparseable or null lowest), then the
    greatest (page, position).
    """
    order = [F.col("loaded_at"), F.col("load_id"), parse_instant("updated"),
             F.col("page"), F.col("position")]
    return last_per_key(flat, {"id": F.col("id")}, order, GAMES_COLUMNS[1:])


def game_key(column: str) -> Column:
    """Surrogate key of a catalogue game from its id column."""
    return surrogate_key(F.col(column).cast("string"))


def stage_catalog(games: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Filter, clean, type and key merged games.

    Keeps games with a non-blank name and a positive playtime (playtime 0
    means unknown). Scores outside 0-100 and playtimes above a year become
    null, keeping the row. Columns named in ``carry`` pass through at the end.
    """
    name = trim_spaces("name")
    kept = games.where(F.coalesce(name != "", F.lit(False)) & (F.col("playtime") > 0))
    metacritic = F.col("metacritic")
    playtime = F.col("playtime")
    return kept.select(
        game_key("id").alias("game_id"),
        name.alias("game_name"),
        F.col("slug").alias("game_slug"),
        trim_spaces("esrb_rating").alias("esrb_rating"),
        parse_date("released").alias("release_date"),
        F.when(metacritic.between(0, 100), metacritic).alias("metacritic_score"),
        F.col("rating").alias("user_rating"),
        F.col("rating_top").alias("max_user_rating"),
        "ratings_count",
        F.when(playtime <= MAX_PLAYTIME_HOURS, playtime).alias("average_playtime_hours"),
        parse_instant("updated").alias("updated_at"),
        *carry,
    )


def fact_catalog(stg: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Catalogue fact columns: staged game plus its release year."""
    return stg.select(
        "game_id", "game_name", "game_slug", "esrb_rating", "release_date",
        F.year("release_date").alias("release_year"),
        "metacritic_score", "user_rating", "max_user_rating", "ratings_count",
        "average_playtime_hours", "updated_at", *carry,
    )


def child_rows(games: DataFrame) -> DataFrame:
    """One row per element of each game's genres and platforms lists.

    ``(parent_id, list_name, list_idx, value)``; empty lists give no rows.
    Children derive from the merged row, so a game whose list shrank keeps
    only the new elements.
    """
    def split(list_name: str) -> DataFrame:
        return games.select(F.col("id").alias("parent_id"),
                            F.posexplode(list_name).alias("list_idx", "value")) \
            .select("parent_id", F.lit(list_name).alias("list_name"),
                    F.col("list_idx").cast("int"), "value")
    return split("genres").unionByName(split("platforms"))


# ---- query entry points over a folder of raw tables -------------------------

def flat_records(spark: SparkSession, root: str) -> DataFrame:
    return flatten_game_records(tables.game_records(spark, root))


def games_merge(spark: SparkSession, root: str) -> DataFrame:
    return merge_loads(flat_records(spark, root))


def stg_catalog(spark: SparkSession, root: str) -> DataFrame:
    return stage_catalog(games_merge(spark, root))


def fct_catalog(spark: SparkSession, root: str) -> DataFrame:
    return fact_catalog(stg_catalog(spark, root))


def child_tables(spark: SparkSession, root: str) -> DataFrame:
    return child_rows(games_merge(spark, root))


# What the stored games keep, so that later records can be compared with them.
LOAD_ORDER = ["loaded_at", "load_id", "changed_at", "page", "position"]
STORED_GAMES = "id bigint, name string, slug string, released string, rating double, rating_top bigint, " \
               "ratings_count bigint, metacritic bigint, playtime bigint, updated string, esrb_rating string, " \
               "genres array<string>, platforms array<string>, load_id bigint, loaded_at timestamp, " \
               "changed_at timestamp, page int, position int"


def games_table(spark: SparkSession, root: str) -> MergedTable:
    """The merged games below ``root``, one row per id."""
    return MergedTable(spark, root, "id", STORED_GAMES)


def merge_records(games: MergedTable, records: DataFrame, label: str) -> None:
    """Merge game records into the stored games; the latest load wins, as in ``merge_loads``.

    Stored games keep what orders them, so the records of one load may come in several parts.
    """
    def latest(rows: DataFrame) -> DataFrame:
        kept = [c for c in rows.columns if c != "id"]
        return last_per_key(rows, {"id": "id"}, [F.col(c) for c in LOAD_ORDER], kept)

    flat = flatten_game_records(records).withColumn("changed_at", parse_instant("updated"))
    games.merge(latest(flat), latest, label)


def games_merge_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Merge the loads into the stored games table and return it.

    Only folders with changed games are rewritten: the same loads change nothing.
    """
    from ludoscope.session import fresh_dir
    games = games_table(spark, store_root or fresh_dir(spark, "games"))
    merge_records(games, tables.game_records(spark, root), uuid.uuid4().hex)
    return games.read().select(*GAMES_COLUMNS)


def child_tables_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Write the games__genres and games__platforms child tables; return both."""
    from ludoscope.session import fresh_dir
    from ludoscope.sinks.store import TableStore
    store = TableStore(spark, store_root or fresh_dir(spark, "children"))
    children = child_tables(spark, root)
    folders = {}
    for list_name in ("genres", "platforms"):
        name = f"games__{list_name}"
        folders[name] = store.write(name, children.where(F.col("list_name") == list_name))
    store.publish(folders)
    return store.read("games__genres").unionByName(store.read("games__platforms"))
