"""Typed casts that turn dirty values into null instead of failing a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_to_int(c: Column | str) -> Column:
    """Double to int, rounding half away from zero; NaN or overflow give null."""
    x = _col(c).cast("double")
    return F.when(~F.isnan(x), F.round(x, 0)).try_cast("int")


def plain_decimal(c: Column | str) -> Column:
    """Trimmed text as a double when it is a plain decimal number, else null.

    'tbd', '7,5' and 'NaN' are not plain decimal numbers.
    """
    t = F.btrim(_col(c), F.lit(" "))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 text to a timestamp, honouring Z, offsets and fractions.

    Unparseable text gives null.
    """
    return F.try_to_timestamp(_col(c))


def parse_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` text to a date; invalid dates give null."""
    return F.try_to_date(_col(c), "yyyy-MM-dd")
