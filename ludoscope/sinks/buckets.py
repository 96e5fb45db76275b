"""Tables of the session's catalogue that are stored ready to be joined."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ludoscope.session import fresh_dir

BUCKETS = 64


def save_in_buckets(df: DataFrame, name: str, key: str, buckets: int = BUCKETS, **options: str) -> DataFrame:
    """Save ``df`` as a table in buckets of ``key``, one file each, and return the table.

    Tables saved with the same number of buckets are joined or grouped on their keys without
    a shuffle, as often as needed. The table's name starts with ``name`` and is new each time.
    Its files lie below the session's shared folder. All rows of a key share a bucket, so
    this is for keys that are spread well. ``options`` go to the writer.
    """
    table = f"{name}_{uuid.uuid4().hex}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key) \
        .options(**options, path=fresh_dir(df.sparkSession, name)).saveAsTable(table)
    return df.sparkSession.table(table)
