"""High-water-mark upserts.

The target's newest change time is a single aggregate, used as an
uncorrelated scalar subquery: Spark computes it once and the filter
against it stays inside the scan's stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludoscope.operators.upsert import upsert


def newer_than_mark(source: DataFrame, target: DataFrame, column: str) -> DataFrame:
    """Source rows strictly newer than the target's greatest ``column``.

    Equal, older and null values never qualify. An empty target (no rows
    at all) is a first run and lets every source row through.
    """
    mark = target.agg(F.max(column)).scalar()
    first_run = ~target.exists()
    return source.where(first_run | (F.col(column) > mark))


def incremental_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                       mark_column: str) -> DataFrame:
    """Upsert into ``target`` the source rows newer than its high-water mark."""
    delta = newer_than_mark(source, target, mark_column)
    return upsert(target, delta, keys)
