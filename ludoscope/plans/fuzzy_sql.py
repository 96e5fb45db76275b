"""Reference SQL (DuckDB dialect) for near-miss title candidates, by brute force.

Compares every staged sales title with every staged catalogue title; fine
as an independent check on small tables, not as a plan for large ones.
DuckDB's ``levenshtein`` counts bytes, so the SQL keeps pairs within a
byte distance that covers two code-point edits of any character; the exact
code-point distance is applied afterwards.
"""

from ludoscope.plans.catalog_sql import STG_CATALOG_SQL
from ludoscope.plans.sales_sql import STG_SALES_SQL


def loose_title(column: str) -> str:
    """Lower-cased, only letters, digits and spaces, spaces collapsed, trimmed."""
    lowered = f"lower(replace({column}, 'İ', 'i̇'))"
    kept = f"regexp_replace({lowered}, '[^\\p{{L}}\\p{{Nd}} ]', '', 'g')"
    return f"trim(regexp_replace({kept}, ' +', ' ', 'g'), ' ')"


FUZZY_TITLE_CANDIDATES_SQL = f"""
WITH s AS (
  SELECT DISTINCT game_name AS sales_name, {loose_title('game_name')} AS l FROM ({STG_SALES_SQL}) x
), c AS (
  SELECT game_id AS catalog_game_id, game_name AS catalog_name, {loose_title('game_name')} AS r
  FROM ({STG_CATALOG_SQL}) y
)
SELECT sales_name, catalog_game_id, catalog_name, l, r
FROM s, c
WHERE length(l) >= 5 AND length(r) >= 5 AND l <> r AND abs(length(l) - length(r)) <= 2
  AND levenshtein(l, r) <= 8
"""
