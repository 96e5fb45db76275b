"""Text expressions.

Trimming removes U+0020 spaces only: tabs and no-break spaces are part of
the value. Blank means null, or empty once trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces; null stays null."""
    return F.btrim(_col(c), F.lit(" "))


def is_blank(c: Column | str) -> Column:
    """True when the value is null or empty after trimming spaces."""
    t = trim_spaces(c)
    return t.isNull() | (t == F.lit(""))


def is_not_blank(c: Column | str) -> Column:
    """True when the value holds something besides spaces (never null)."""
    return F.coalesce(trim_spaces(c) != F.lit(""), F.lit(False))


def title_key(c: Column | str) -> Column:
    """Match key for titles: trimmed of spaces, Unicode lower-cased.

    No accent, punctuation or inner-space folding, so two titles match
    only when they differ by case and edge spaces.
    """
    return F.lower(trim_spaces(c))


def loose_title(c: Column | str) -> Column:
    """Looser title form for near-miss matching.

    Lower-cased, every character that is not a letter, digit or space
    removed, runs of spaces collapsed, edges trimmed.
    """
    lowered = F.lower(_col(c))
    kept = F.regexp_replace(lowered, r"[^\p{L}\p{Nd} ]", "")
    collapsed = F.regexp_replace(kept, " +", " ")
    return trim_spaces(collapsed)
