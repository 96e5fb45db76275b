"""Pick one row per key by an ordering.

``row_number() == 1`` over a window partitioned by the key: Catalyst turns
this into a group limit that keeps the first row of each key inside every
map task before the shuffle, and again after it. A key that holds a third
of all rows therefore still sends one row per task across the network.
The remaining columns break ties, so the result is deterministic under any
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASC = "asc"
DESC = "desc"


def _pick(df: DataFrame, keys: dict[str, Column | str],
          order: Sequence[tuple[Column | str, str]], columns: Sequence[str]) -> DataFrame:
    """Rows first in ``order`` per key; ``order`` terms are (expression, asc|desc),
    nulls last. Column-name terms sort the carried column itself."""
    extra = {}
    sort = []
    for i, (expr, direction) in enumerate(order):
        if isinstance(expr, str) and expr in columns:
            c = F.col(expr)
        else:
            name = f"_o{i}"
            extra[name] = F.col(expr) if isinstance(expr, str) else expr
            c = F.col(name)
        sort.append(c.desc_nulls_last() if direction == DESC else c.asc_nulls_last())
    used = {e for e, _ in order if isinstance(e, str)}
    sort += [F.col(c).asc_nulls_last() for c in columns if c not in used]
    keyed = df.select(*[(F.col(e) if isinstance(e, str) else e).alias(f"_k_{n}")
                        for n, e in keys.items()],
                      *[F.col(c) for c in columns],
                      *[e.alias(n) for n, e in extra.items()])
    # A 64-bit hash of the key leads the partitioning, so sorting compares
    # fixed-width prefixes instead of long keys such as titles.
    key_cols = [F.col(f"_k_{n}") for n in keys]
    w = Window.partitionBy(F.xxhash64(*key_cols), *key_cols).orderBy(*sort)
    first = keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return first.select(*[F.col(f"_k_{n}").alias(n) for n in keys], *columns)


def first_per_key(df: DataFrame, keys: dict[str, Column | str],
                  order: Sequence[tuple[Column | str, str]],
                  columns: Sequence[str]) -> DataFrame:
    """One row per key: the first in ``order`` (nulls last in each term).

    Remaining ties go to the row whose ``columns`` are smallest (nulls
    last). Returns the key columns followed by ``columns`` of the chosen row.
    """
    return _pick(df, keys, order, columns)


def last_per_key(df: DataFrame, keys: dict[str, Column | str],
                 order: Sequence[Column | str], columns: Sequence[str]) -> DataFrame:
    """One row per key: the greatest in ``order``, null terms lowest.

    Used for "the newest version wins" merges; ties go to the greatest
    ``columns`` (nulls lowest). See ``first_per_key``.
    """
    terms = [(e, DESC) for e in order]
    # Tie-breakers descend as well: listed explicitly so they sort greatest first.
    terms += [(c, DESC) for c in columns if not (isinstance(c, str) and c in
                                                 {e for e in order if isinstance(e, str)})]
    return _pick(df, keys, terms, columns)
