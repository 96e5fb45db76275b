"""The 38 declared contracts of the built tables and the tables they check."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludoscope.operators.quality import NOT_NULL, RELATIONSHIPS, UNIQUE, Check


def _u(t, c): return Check(t, c, UNIQUE)
def _n(t, c): return Check(t, c, NOT_NULL)
def _r(t, c, pt, pc): return Check(t, c, RELATIONSHIPS, pt, pc)


# Declarations per built table: unique (U), not null (N), relationships (R).
CHECKS: list[Check] = [
    _u("platform_seed", "platform_code"), _n("platform_seed", "platform_code"),
    _n("platform_seed", "platform_name"), _n("platform_seed", "manufacturer"),
    _u("stg_catalog", "game_id"), _n("stg_catalog", "game_id"), _n("stg_catalog", "game_name"),
    _u("stg_sales", "game_platform_id"), _n("stg_sales", "game_platform_id"),
    _n("stg_sales", "game_name"),
    _u("dim_genre", "genre_id"), _n("dim_genre", "genre_id"),
    _u("dim_genre", "genre_name"), _n("dim_genre", "genre_name"),
    _u("dim_publisher", "publisher_id"), _n("dim_publisher", "publisher_id"),
    _u("dim_publisher", "publisher_name"), _n("dim_publisher", "publisher_name"),
    _u("dim_platform", "platform_code"), _n("dim_platform", "platform_code"),
    _u("fct_catalog", "game_id"), _n("fct_catalog", "game_id"),
    _n("fct_catalog", "game_name"), _n("fct_catalog", "updated_at"),
    _u("fct_sales", "game_platform_id"), _n("fct_sales", "game_platform_id"),
    _n("fct_sales", "game_id"), _n("fct_sales", "platform_code"), _n("fct_sales", "game_name"),
    _r("fct_sales", "platform_code", "dim_platform", "platform_code"),
    _r("fct_sales", "genre_id", "dim_genre", "genre_id"),
    _r("fct_sales", "publisher_id", "dim_publisher", "publisher_id"),
    _u("fct_enriched", "game_platform_id"), _n("fct_enriched", "game_platform_id"),
    _n("fct_enriched", "game_id"), _n("fct_enriched", "game_name"),
    _r("fct_enriched", "genre_id", "dim_genre", "genre_id"),
    _r("fct_enriched", "publisher_id", "dim_publisher", "publisher_id"),
]

# Tables each built table is made from, directly.
BUILT_FROM: dict[str, list[str]] = {
    "platform_seed": [],
    "stg_catalog": [],
    "stg_sales": [],
    "dim_genre": ["stg_sales"],
    "dim_publisher": ["stg_sales"],
    "dim_platform": ["stg_sales", "platform_seed"],
    "fct_catalog": ["stg_catalog"],
    "fct_sales": ["stg_sales", "platform_seed", "dim_genre", "dim_publisher", "dim_platform"],
    "fct_enriched": ["fct_sales", "fct_catalog"],
}

BUILD_ORDER = list(BUILT_FROM)

SALES_TABLES = ["platform_seed", "stg_sales", "dim_genre", "dim_publisher",
                "dim_platform", "fct_sales"]
CATALOG_TABLES = ["stg_catalog", "fct_catalog"]
MARTS = ["dim_genre", "dim_publisher", "dim_platform", "fct_catalog", "fct_sales", "fct_enriched"]


def null_measures(table: str) -> dict[str, Column]:
    """Null counts of the columns that ``table`` declares not null, to take while it is written."""
    return {c.column: F.count_if(F.col(c.column).isNull())
            for c in CHECKS if c.table == table and c.rule == NOT_NULL}


def ancestors(table: str) -> set[str]:
    """Every table ``table`` is built from, directly or not."""
    seen: set[str] = set()
    todo = list(BUILT_FROM[table])
    while todo:
        t = todo.pop()
        if t not in seen:
            seen.add(t)
            todo.extend(BUILT_FROM[t])
    return seen


def checks_for(table_names: list[str]) -> list[Check]:
    return [c for c in CHECKS if c.table in table_names]
