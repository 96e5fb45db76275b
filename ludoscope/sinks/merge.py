"""Tables that are kept current by merging rows into them by key.

The rows are spread over folders by a hash of their key. A merge reads only the
folders that its keys fall into and replaces only those that it changes, so its cost
follows the batch and not the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludoscope.functions import fingerprint


class MergedTable:
    """A table below ``root`` with one row per ``key``."""

    def __init__(self, spark: SparkSession, root: str, key: str, schema: str, parts: int = 64):
        self.spark = spark
        self.path, self.pending = f"{root.rstrip('/')}/rows", f"{root.rstrip('/')}/pending"
        self.key, self.schema, self.parts = key, schema, parts
        spark.createDataFrame([], f"{schema}, part int").write.mode("append") \
            .partitionBy("part").parquet(self.path)

    def _stored(self, path: str) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, part int").parquet(path)

    def read(self) -> DataFrame:
        return self._stored(self.path).drop("part")

    def merge(self, batch: DataFrame, winners: Callable[[DataFrame], DataFrame], label: str) -> None:
        """Merge ``batch``; ``winners`` picks one row per key from stored and new rows.

        The new contents are complete under ``label`` before any folder is replaced. A
        merge that was stopped in between is finished from there when it runs again with
        the same label, so no stored row is lost. Merging the same rows again changes nothing.
        """
        pending, complete = f"{self.pending}/{label}", f"{self.pending}/{label}-complete"
        try:
            self.spark.read.parquet(complete)
        except AnalysisException:
            part = F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")
            touched = _parts(batch.select(part.alias("part")))
            old = self._stored(self.path).where(F.col("part").isin(touched)).drop("part")
            winners(old.unionByName(batch.select(old.columns))).select(old.columns) \
                .withColumn("part", part).repartition("part").write.mode("overwrite") \
                .partitionBy("part").parquet(pending)
            self.spark.range(1).write.mode("overwrite").parquet(complete)
        merged = self._stored(pending)
        before = self._stored(self.path).where(F.col("part").isin(_parts(merged)))
        changed = _parts(_prints(merged).exceptAll(_prints(before)))
        if changed:
            merged.where(F.col("part").isin(changed)).repartition("part").write.mode("overwrite") \
                .option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(self.path)


def _parts(rows: DataFrame) -> list[int]:
    """Numbers of the folders that hold ``rows``: a table has few of them."""
    return [r["part"] for r in rows.select("part").distinct().collect()]


def _prints(rows: DataFrame) -> DataFrame:
    """A fingerprint of each folder's rows, whatever their order."""
    values = [c for c in rows.columns if c != "part"]
    return rows.groupBy("part").agg(F.count(F.lit(1)), F.bit_xor(fingerprint(rows, values)))
