"""Streaming jobs equal their batch counterparts, also across restarts."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ludoscope.plans import catalog
from ludoscope.streaming import catalog_stream
from tests.conftest import data_dir, normalise


def land_in_chunks(src: str, folder: str, parts_per_load: int = 2) -> list[str]:
    """Copy game_records into files per load, each load split in reversed chunks."""
    table = pq.read_table(src)
    loads = sorted({(r["loaded_at"], r["load_id"]) for r in
                    table.select(["loaded_at", "load_id"]).to_pylist()})
    os.makedirs(folder, exist_ok=True)
    paths = []
    for at, lid in loads:
        part = table.filter(pc.equal(table["load_id"], lid))
        n = part.num_rows
        bounds = [n * i // parts_per_load for i in range(parts_per_load + 1)]
        for i in reversed(range(parts_per_load)):   # later positions land first
            path = os.path.join(folder, f"{len(paths):04d}.parquet")
            pq.write_table(part.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
            os.utime(path, (1_700_000_000 + len(paths), 1_700_000_000 + len(paths)))
            paths.append(path)
    return paths


def test_stream_merge_with_split_loads_and_restart(spark, tmp_path):
    root = data_dir("sf0.001")
    landing = str(tmp_path / "landing")
    paths = land_in_chunks(f"{root}/game_records.parquet", landing)
    hold = paths[len(paths) // 2:]
    for p in hold:                                   # not landed yet
        os.rename(p, p + ".later")
    schema = spark.read.parquet(f"{root}/game_records.parquet").schema
    store = catalog.games_table(spark, f"file://{tmp_path}/tables")
    ckpt = f"file://{tmp_path}/ckpt"

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
    catalog_stream.merge_stream(stream(), store, ckpt)
    for p in hold:
        os.rename(p + ".later", p)
        os.utime(p, (1_800_000_000 + hold.index(p),) * 2)
    catalog_stream.merge_stream(stream(), store, ckpt)    # restarted query continues
    got = store.read().select(*catalog.GAMES_COLUMNS)
    assert normalise(got.collect()) == normalise(catalog.games_merge(spark, root).collect())


def test_daily_counts_equal_batch(spark):
    from pyspark.sql import functions as F
    from ludoscope.functions import parse_instant
    root = data_dir("sf0.01")
    got = catalog_stream.catalog_updates_per_day(spark, root)
    recs = spark.read.parquet(f"{root}/game_records.parquet") \
        .select(F.to_date(parse_instant("updated")).alias("day"), "id").where("day IS NOT NULL")
    want = recs.groupBy("day").agg(F.count(F.lit(1)).alias("records"),
                                   F.count_distinct("id").alias("distinct_ids"))
    assert normalise(got.collect()) == normalise(want.collect())
