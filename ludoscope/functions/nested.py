"""Plucking names out of the API's nested objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def esrb_name(c: Column | str = "esrb_rating") -> Column:
    """Name of the age-rating object; null when the object is null."""
    obj = F.col(c) if isinstance(c, str) else c
    return obj.getField("name")


def genre_names(c: Column | str = "genres") -> Column:
    """Genre names in API order; a null list gives [], a nameless element null."""
    arr = F.col(c) if isinstance(c, str) else c
    names = F.transform(arr, lambda g: g.getField("name"))
    return F.coalesce(names, F.array().cast("array<string>"))


def platform_names(c: Column | str = "parent_platforms") -> Column:
    """Parent-platform names in order; a null list gives []."""
    arr = F.col(c) if isinstance(c, str) else c
    names = F.transform(arr, lambda p: p.getField("platform").getField("name"))
    return F.coalesce(names, F.array().cast("array<string>"))
