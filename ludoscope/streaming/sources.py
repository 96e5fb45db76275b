"""Streaming readers over landed raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludoscope.sources import tables


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of raw table ``name`` below ``root`` as they land.

    The table may be one Parquet file or a folder of them; new files that
    land later are picked up by later micro-batches.
    """
    schema = tables.read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root) \
        if _is_single_file(spark, root, name) else reader.parquet(tables.table_path(root, name))


def _is_single_file(spark: SparkSession, root: str, name: str) -> bool:
    files = spark.read.parquet(tables.table_path(root, name)).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(f"{name}.parquet")
