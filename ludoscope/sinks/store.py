"""Tables that a job publishes together.

A job writes each table with Spark's own writer into a new folder. Publishing
appends one row that names the current folder of every table, so readers see all
tables of a job at once or none, and a stopped job changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

POINTER = "number bigint, folders map<string, string>, note string"


class TableStore:
    """The published tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pointer = f"{self.root}/_current"
        #: What was measured while writing, by table.
        self.measured: dict[str, dict] = {}
        # An empty append creates the folder, so readers never miss it.
        spark.createDataFrame([], POINTER).write.mode("append").parquet(self.pointer)

    def write(self, name: str, df: DataFrame, measures: dict[str, Column] | None = None) -> str:
        """Write ``df`` to a new folder for table ``name``, unpublished; return the folder.

        ``measures`` are aggregates taken while the rows are written, without a scan
        of their own; ``measured`` then holds them beside the number of rows. Hash keys
        in hex make up much of the tables, so they are packed with a codec that halves these.
        """
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        seen = Observation()
        df.observe(seen, F.count(F.lit(1)).alias("rows"),
                   *[c.alias(n) for n, c in (measures or {}).items()]) \
            .write.option("compression", "zstd").parquet(path)
        self.measured[name] = seen.get
        return path

    def _latest(self) -> tuple[int, dict[str, str], str | None]:
        row = self.spark.read.schema(POINTER).parquet(self.pointer) \
            .agg(F.max_by(F.struct("number", "folders", "note"), "number").alias("last")).first()["last"]
        return tuple(row) if row else (0, {}, None)

    def folders(self) -> dict[str, str]:
        """The folder of every published table."""
        return self._latest()[1]

    def note(self) -> str | None:
        """What the last job noted about its progress."""
        return self._latest()[2]

    def publish(self, folders: dict[str, str], note: str | None = None) -> None:
        """Make these folders the tables' current ones, all at once; other tables stay."""
        number, before, _ = self._latest()
        self.spark.createDataFrame([(number + 1, {**before, **folders}, note)], POINTER) \
            .coalesce(1).write.mode("append").parquet(self.pointer)

    def read(self, name: str) -> DataFrame | None:
        """The published table ``name``, or None."""
        path = self.folders().get(name)
        return None if path is None else self.spark.read.parquet(path)
