"""Streams of catalogue loads: merged games, fact by high-water mark, daily counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.functions import parse_instant
from ludoscope.operators.upsert import upsert
from ludoscope.plans import catalog, catalog_jobs
from ludoscope.session import fresh_dir
from ludoscope.sinks.merge import MergedTable
from ludoscope.sinks.store import TableStore
from ludoscope.streaming.sources import read_table_stream


def _once(store: TableStore, batch_id: int) -> bool:
    """True when ``batch_id`` has not been published yet (replays are skipped)."""
    return int(store.note() or -1) < batch_id


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None],
               checkpoint: str) -> None:
    """Run ``handler`` on every micro-batch of ``stream`` until the input is drained."""
    q = stream.writeStream.foreachBatch(handler).trigger(availableNow=True) \
        .option("checkpointLocation", checkpoint).start()
    q.awaitTermination()


def merge_stream(stream: DataFrame, games: MergedTable, checkpoint: str) -> None:
    """Merge each micro-batch of game records into the stored games table.

    The stored games keep what orders them, so it doesn't matter which micro-batch
    carried a record. A micro-batch that runs again after a stop is finished where it stood.
    """
    run_stream(stream, lambda batch, number: catalog.merge_records(games, batch, f"batch-{number}"), checkpoint)


def catalog_stream_merge(spark: SparkSession, root: str) -> DataFrame:
    """The merged games table kept current from the stream of game records."""
    base = fresh_dir(spark, "games-stream")
    games = catalog.games_table(spark, f"{base}/games")
    merge_stream(read_table_stream(spark, root, "game_records"), games, f"{base}/checkpoint")
    return games.read().select(*catalog.GAMES_COLUMNS)


def incremental_stream(stream: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Per micro-batch of whole loads: merge games, stage, upsert the fact.

    The games table and the fact are published together, so a reader never
    sees one without the other.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not _once(store, batch_id):
            return
        flat = catalog_jobs.records_as_loads(batch).cache()
        games = store.read("games")
        fact = store.read("fct_catalog")
        batch_games = catalog_jobs.merged_games(flat)
        new_games = batch_games if games is None else upsert(games, batch_games, ["id"])
        if fact is None:
            mark, rows = None, 0
        else:
            stats = fact.agg(F.max("updated_at").alias("m"), F.count(F.lit(1)).alias("n")).first()
            mark, rows = stats["m"], stats["n"]
        delta = catalog_jobs.fact_after_loads(flat, mark, rows)
        new_fact = delta if fact is None else upsert(fact, delta, ["game_id"])
        games_path = store.write("games", new_games)
        fact_path = store.write("fct_catalog", new_fact)
        store.publish({"games": games_path, "fct_catalog": fact_path}, str(batch_id))
        flat.unpersist()

    run_stream(stream, handle, checkpoint)


def catalog_stream_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue fact kept current by high-water mark from a stream of loads."""
    base = fresh_dir(spark, "fact-stream")
    store = TableStore(spark, f"{base}/tables")
    incremental_stream(read_table_stream(spark, root, "game_records"), store,
                       f"{base}/checkpoint")
    return store.read("fct_catalog")


def updates_per_day_stream(stream: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Count records per (UTC day of change, id) with Spark's streaming state.

    There is no watermark: late records still count, so the state keeps
    every (day, id) seen. Each micro-batch's updated counts replace their
    rows in the published table.
    """
    # The UTC calendar day, computed from epoch time so that the session's
    # time zone plays no part.
    micros_per_day = 86_400_000_000
    day = F.date_from_unix_date(
        F.floor(F.unix_micros(parse_instant("updated")) / micros_per_day).cast("int"))
    dated = stream.select(day.alias("day"), "id").where(F.col("day").isNotNull())
    counts = dated.groupBy("day", "id").agg(F.count(F.lit(1)).alias("records"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not _once(store, batch_id):
            return
        current = store.read("day_id_counts")
        nxt = batch if current is None else upsert(current, batch, ["day", "id"])
        store.publish({"day_id_counts": store.write("day_id_counts", nxt)}, str(batch_id))

    q = counts.writeStream.outputMode("update").foreachBatch(handle) \
        .trigger(availableNow=True).option("checkpointLocation", checkpoint).start()
    q.awaitTermination()


def catalog_updates_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Records and distinct ids per day of change time, from the record stream."""
    base = fresh_dir(spark, "daily-stream")
    store = TableStore(spark, f"{base}/tables")
    updates_per_day_stream(read_table_stream(spark, root, "game_records"), store,
                           f"{base}/checkpoint")
    counts = store.read("day_id_counts")
    if counts is None:
        return spark.createDataFrame([], "day date, records bigint, distinct_ids bigint")
    return counts.groupBy("day").agg(F.sum("records").alias("records"),
                                     F.count(F.lit(1)).alias("distinct_ids"))
