"""Rows that can be told apart even if their ids are null or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoscope.session import stored

ROW = "_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs``, stored with a number per row."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def named(docs: DataFrame) -> DataFrame:
    """``docs`` named by id and text: enough where a verdict follows from the text alone."""
    return docs.withColumn(ROW, F.struct("doc_id", F.xxhash64("text").alias("text")))


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` without those that ``dropped`` lists, and without the column that tells them apart."""
    return rows.join(dropped.select(ROW), ROW, "left_anti").drop(ROW)
