"""Reference SQL (DuckDB dialect) for catalogue history and matching checks."""

from ludoscope.plans.catalog_sql import FCT_CATALOG_SQL, FLAT_RECORDS_SQL, GAMES_MERGE_SQL
from ludoscope.plans.matching_sql import title_key
from ludoscope.plans.sales_sql import FCT_SALES_SQL

CATALOG_NAME_DEDUP_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY {title_key('game_name')}
                               ORDER BY ratings_count DESC NULLS LAST, game_id) AS rn
  FROM ({FCT_CATALOG_SQL}) c
)
SELECT game_id, game_name, game_slug, esrb_rating, release_date, release_year, metacritic_score,
       user_rating, max_user_rating, ratings_count, average_playtime_hours, updated_at
FROM r WHERE rn = 1
"""

LATE_UPDATES_SQL = f"""
WITH f AS ({FLAT_RECORDS_SQL}),
per_load AS (SELECT id, loaded_at, load_id, max(upd) AS m FROM f GROUP BY 1, 2, 3),
prior AS (
  SELECT id, loaded_at, load_id,
         max(m) OVER (PARTITION BY id ORDER BY loaded_at, load_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM per_load
)
SELECT f.id, f.load_id, f.page, f.position, CAST(f.upd AS TIMESTAMP) AS updated_at,
       CAST(p.prior_max AS TIMESTAMP) AS prior_max
FROM f JOIN prior p ON f.id = p.id AND f.loaded_at = p.loaded_at AND f.load_id = p.load_id
WHERE f.upd IS NOT NULL AND p.prior_max IS NOT NULL AND f.upd <= p.prior_max
"""

TOPK_BY_RATING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rating DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, name, rating, ratings_count
FROM ({GAMES_MERGE_SQL}) g
ORDER BY rating DESC NULLS LAST, id LIMIT 10000
"""

CATALOG_AS_OF_SQL = GAMES_MERGE_SQL.replace(
    "FROM game_records", "FROM game_records WHERE loaded_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'")

UNMATCHED_SALES_TITLES_SQL = f"""
WITH titles AS (SELECT DISTINCT {title_key('game_name')} AS t FROM ({FCT_CATALOG_SQL}) c)
SELECT game_name, count(*) AS rows, CAST(sum(CAST(global_sales AS DECIMAL(20,6))) AS DOUBLE) AS global_sales
FROM ({FCT_SALES_SQL}) s
GROUP BY game_name
HAVING NOT bool_or({title_key('game_name')} IN (SELECT t FROM titles))
"""

RELEASE_YEAR_CONFLICTS_SQL = f"""
SELECT s.game_platform_id, c.game_id AS catalog_game_id, s.release_year AS sales_year,
       c.release_year AS catalog_year, c.release_year - s.release_year AS gap
FROM ({FCT_SALES_SQL}) s
JOIN ({FCT_CATALOG_SQL}) c ON {title_key('s.game_name')} = {title_key('c.game_name')}
WHERE s.release_year <= 2016 AND c.release_year IS NOT NULL AND c.release_year <> s.release_year
"""

_EARLY_FCT_SQL = FCT_CATALOG_SQL.replace(
    "FROM game_records", "FROM game_records WHERE loaded_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'")

CATALOG_FACT_INCREMENTAL_SQL = f"""
WITH target AS ({_EARLY_FCT_SQL}),
source AS ({FCT_CATALOG_SQL}),
mark AS (SELECT max(updated_at) AS m, count(*) AS n FROM target),
delta AS (
  SELECT s.* FROM source s, mark
  WHERE mark.n = 0 OR s.updated_at > mark.m
)
SELECT * FROM target WHERE game_id NOT IN (SELECT game_id FROM delta)
UNION ALL
SELECT * FROM delta
"""
