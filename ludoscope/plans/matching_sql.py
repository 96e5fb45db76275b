"""Reference SQL (DuckDB dialect) for the cross-source match, as independent checks."""

from ludoscope.plans.catalog_sql import FCT_CATALOG_SQL
from ludoscope.plans.sales_sql import FCT_SALES_SQL


def title_key(column: str) -> str:
    """Title match key: trimmed of spaces, Unicode lower-cased ('\u0130' -> 'i' + U+0307)."""
    return f"lower(replace(trim({column}, ' '), '\u0130', 'i\u0307'))"


FCT_ENRICHED_SQL = f"""
SELECT s.game_platform_id, s.game_id, s.game_name, s.platform_code, s.platform_name,
       s.manufacturer, s.release_year, s.esrb_rating, s.genre_id, s.publisher_id, s.developer,
       s.na_sales, s.eu_sales, s.jp_sales, s.other_sales, s.global_sales,
       c.metacritic_score, c.user_rating, c.ratings_count, c.average_playtime_hours
FROM ({FCT_SALES_SQL}) s
JOIN ({FCT_CATALOG_SQL}) c ON {title_key('s.game_name')} = {title_key('c.game_name')}
WHERE s.release_year <= 2016
"""

MATCH_COVERAGE_SQL = f"""
WITH titles AS (SELECT DISTINCT {title_key('game_name')} AS t FROM ({FCT_CATALOG_SQL}) c),
f AS (
  SELECT s.*, (t.t IS NOT NULL) AS matched
  FROM ({FCT_SALES_SQL}) s LEFT JOIN titles t ON {title_key('s.game_name')} = t.t
)
SELECT release_year, count(*) AS rows, count(*) FILTER (WHERE matched) AS matched_rows,
       CAST(sum(CAST(global_sales AS DECIMAL(20,6))) AS DOUBLE) AS global_sales,
       CAST(sum(CAST(global_sales AS DECIMAL(20,6))) FILTER (WHERE matched) AS DOUBLE) AS matched_sales
FROM f GROUP BY release_year
"""

TITLE_COVERAGE_SQL = f"""
WITH sold AS MATERIALIZED (SELECT *, {title_key('game_name')} AS title FROM ({FCT_SALES_SQL}) s),
games AS MATERIALIZED (SELECT {title_key('game_name')} AS title, release_year FROM ({FCT_CATALOG_SQL}) c),
conflicts AS (
  SELECT platform_code, count(*) AS n FROM sold JOIN games USING (title)
  WHERE sold.release_year <> games.release_year GROUP BY platform_code)
SELECT platform_code, count(*) AS sales_rows,
       count(*) FILTER (title IN (SELECT title FROM games)) AS matched_rows,
       coalesce(any_value(n), 0) AS year_conflicts,
       round(sum(global_sales), 2) AS sales,
       coalesce(round(sum(global_sales) FILTER (title IN (SELECT title FROM games)), 2), 0) AS matched_sales
FROM sold LEFT JOIN conflicts USING (platform_code) GROUP BY platform_code
"""
