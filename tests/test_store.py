"""Stored tables: readers see what was published last, never a half-written table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ludoscope.sinks.merge import MergedTable
from ludoscope.sinks.store import TableStore


def test_failed_write_leaves_the_published_version(spark, tmp_path):
    store = TableStore(spark, f"file://{tmp_path}/store")
    assert store.read("t") is None
    store.publish({"t": store.write("t", spark.range(3))})
    bad = spark.range(5).withColumn("x", F.when(F.col("id") == 4, F.lit("oops")).cast("int"))
    with pytest.raises(Exception):
        store.write("t", bad)           # fails half-way, never published
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]
    store.publish({"t": store.write("t", spark.range(7))})
    assert store.read("t").count() == 7


def test_hash_keys_take_little_more_than_their_bits(spark, tmp_path):
    keys = spark.range(0, 20_000, 1, 1).select(F.md5(F.col("id").cast("string")).alias("key"))
    TableStore(spark, f"file://{tmp_path}/store").write("t", keys)
    written = sum(f.stat().st_size for f in (tmp_path / "store" / "t").rglob("*.parquet"))
    assert written < 20_000 * 24            # 16 bytes each, written as 32 characters


def test_tables_are_published_together_and_measured_while_written(spark, tmp_path):
    store = TableStore(spark, f"file://{tmp_path}/store")
    a = store.write("a", spark.range(1), {"most": F.max("id")})
    b = store.write("b", spark.range(2))
    assert store.read("a") is None and store.read("b") is None
    store.publish({"a": a, "b": b}, "both")
    assert store.read("a").count() == 1 and store.read("b").count() == 2
    assert store.measured == {"a": {"rows": 1, "most": 0}, "b": {"rows": 2}} and store.note() == "both"


def files(path) -> dict[str, set[str]]:
    """Data files by folder."""
    return {d.name: {f.name for f in d.glob("*.parquet")} for d in path.iterdir() if d.is_dir()}


def test_merge_rewrites_only_folders_with_changed_rows(spark, tmp_path):
    table = MergedTable(spark, f"file://{tmp_path}/t", "id", "id bigint, value bigint", parts=16)

    def greatest(rows):
        return rows.groupBy("id").agg(F.max("value").alias("value"))
    first = spark.range(200).withColumn("value", F.col("id"))
    table.merge(first, greatest, "one")
    before = files(tmp_path / "t" / "rows")
    table.merge(first, greatest, "same rows")
    table.merge(first.where("id < 50").withColumn("value", F.lit(-1).cast("bigint")), greatest, "losing rows")
    assert files(tmp_path / "t" / "rows") == before
    update = spark.createDataFrame([(7, 900), (None, 1), (None, 2)], "id bigint, value bigint")
    table.merge(update, greatest, "two")
    after = files(tmp_path / "t" / "rows")
    assert 1 <= sum(after[d] != before.get(d) for d in after) <= 2
    want = {i: i for i in range(200)} | {7: 900, None: 2}
    assert {r["id"]: r["value"] for r in table.read().collect()} == want


def test_stopped_merge_is_finished_without_losing_rows(spark, tmp_path):
    import shutil
    table = MergedTable(spark, f"file://{tmp_path}/t", "id", "id bigint, value bigint", parts=4)
    table.merge(spark.range(40).withColumn("value", F.col("id")), lambda rows: rows, "one")
    changed = spark.range(40, 50).withColumn("value", F.col("id"))
    table.merge(changed, lambda rows: rows, "two")
    shutil.rmtree(tmp_path / "t" / "rows" / "part=2")    # as if stopped between removing and replacing a folder
    table.merge(changed, lambda rows: rows, "two")
    assert sorted(r["id"] for r in table.read().collect()) == list(range(50))
