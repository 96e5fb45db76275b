"""Surrogate keys: lower-case hex MD5 over one or more values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text written for a null part of a composite key, and the part separator.
NULL_SENTINEL = "_null_"
SEPARATOR = "-"


def surrogate_key(*cols: Column | str, separator: str = SEPARATOR,
                  null_text: str = NULL_SENTINEL) -> Column:
    """MD5 of the parts' text joined by ``separator`` (UTF-8).

    A single part is hashed as it is, so ``surrogate_key("genre")`` is
    ``md5(genre)``. Nulls become ``null_text`` so they still give a key.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"),
                        F.lit(null_text)) for c in cols]
    joined = parts[0] if len(parts) == 1 else F.concat_ws(separator, *parts)
    return F.md5(joined)


def fingerprint(df: DataFrame, columns: list[str]) -> Column:
    """64-bit hash of a row's values that tells apart where its nulls stand.

    Spark's hash passes over nulls, so their places are hashed as well.
    """
    lists = [c for c in columns if df.schema[c].dataType.typeName() == "array"]
    return F.xxhash64(*columns, F.array(*[F.col(c).isNull() for c in columns]),
                      *[F.transform(c, lambda x: x.isNull()) for c in lists])
