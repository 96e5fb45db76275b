"""Reference SQL (DuckDB dialect) for the sales analyses, as independent checks."""

from ludoscope.plans.catalog_sql import GAMES_MERGE_SQL, STG_CATALOG_SQL
from ludoscope.plans.matching_sql import FCT_ENRICHED_SQL
from ludoscope.plans.sales_sql import DIM_GENRE_SQL, DIM_PUBLISHER_SQL, FCT_SALES_SQL


def money(column: str) -> str:
    """Sum of a sales column, added exactly as decimals, as double."""
    return f"CAST(sum(CAST({column} AS DECIMAL(20,6))) AS DOUBLE)"


def share(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} <> 0 THEN {part} * 100.0 / {whole} END"


_F = f"({FCT_SALES_SQL})"
_G = f"({DIM_GENRE_SQL})"
_P = f"({DIM_PUBLISHER_SQL})"

REPORT_GENRE_TRENDS_SQL = f"""
WITH t AS (
  SELECT f.release_year, g.genre_name, {money('f.global_sales')} AS sales
  FROM {_F} f LEFT JOIN {_G} g ON f.genre_id = g.genre_id GROUP BY 1, 2
)
SELECT release_year, genre_name, sales, {share('sales', 'sum(sales) OVER (PARTITION BY release_year)')} AS pct
FROM t
"""

_REGIONS = [("NA", "na_sales"), ("EU", "eu_sales"), ("JP", "jp_sales"), ("OTHER", "other_sales")]


def _by_region(key: str, join: str = "") -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{r}' AS region, {key} AS k, {money('f.' + c)} AS sales FROM {_F} f {join} GROUP BY {key}"
        for r, c in _REGIONS)
    return f"""
WITH t AS ({parts})
SELECT region, k, sales, {share('sales', 'sum(sales) OVER (PARTITION BY region)')} AS pct FROM t
"""


REPORT_REGIONAL_PREFERENCES_SQL = f"""
SELECT region, k AS genre_name, sales, pct FROM ({_by_region('g.genre_name', f'LEFT JOIN {_G} g ON f.genre_id = g.genre_id')}) x
"""

MANUFACTURER_REGION_SHARE_SQL = f"""
SELECT region, k AS manufacturer, sales, pct FROM ({_by_region('f.manufacturer')}) x
"""

REPORT_NICHE_SHARE_SQL = f"""
WITH t AS (
  SELECT {money("CASE WHEN g.genre_name IN ('Puzzle', 'Adventure', 'Strategy') THEN f.global_sales END")} AS niche_sales,
         {money('f.global_sales')} AS total_sales
  FROM {_F} f LEFT JOIN {_G} g ON f.genre_id = g.genre_id
)
SELECT niche_sales, total_sales, {share('niche_sales', 'total_sales')} AS pct FROM t
"""

ESRB_RATING_SALES_SQL = f"""
WITH t AS (
  SELECT nullif(esrb_rating, '') AS esrb_rating, count(*) AS rows, {money('global_sales')} AS sales
  FROM {_F} f GROUP BY 1
)
SELECT esrb_rating, rows, sales, {share('sales', 'sum(sales) OVER ()')} AS pct FROM t
"""

PUBLISHER_RANKING_BY_YEAR_SQL = f"""
WITH t AS (
  SELECT f.release_year, p.publisher_name, {money('f.global_sales')} AS sales
  FROM {_F} f JOIN {_P} p ON f.publisher_id = p.publisher_id
  WHERE f.release_year IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY release_year ORDER BY sales DESC NULLS LAST, publisher_name) AS rank
  FROM t
)
SELECT release_year, CAST(rank AS INTEGER) AS rank, publisher_name, sales FROM r WHERE rank <= 5
"""

PLATFORM_LIFECYCLE_SQL = f"""
WITH y AS (
  SELECT platform_code, release_year, {money('global_sales')} AS s
  FROM {_F} f WHERE release_year IS NOT NULL GROUP BY 1, 2
), peak AS (
  SELECT platform_code, release_year AS peak_year, s AS peak_sales,
         row_number() OVER (PARTITION BY platform_code ORDER BY s DESC, release_year) AS rn
  FROM y WHERE s IS NOT NULL
), o AS (
  SELECT platform_code, min(release_year) AS first_year, max(release_year) AS last_year,
         {money('global_sales')} AS total_sales, count(DISTINCT game_name) AS titles
  FROM {_F} f GROUP BY 1
)
SELECT o.platform_code, o.first_year, o.last_year, p.peak_year, p.peak_sales, o.total_sales, o.titles
FROM o LEFT JOIN peak p ON o.platform_code = p.platform_code AND p.rn = 1
"""

CROSS_PLATFORM_TITLES_SQL = f"""
WITH t AS (
  SELECT game_name, count(DISTINCT platform_code) AS platforms, {money('global_sales')} AS total_sales
  FROM {_F} f GROUP BY 1 HAVING count(DISTINCT platform_code) >= 2
), b AS (
  SELECT game_name, platform_code,
         row_number() OVER (PARTITION BY game_name ORDER BY global_sales DESC NULLS LAST, platform_code) AS rn
  FROM {_F} f
)
SELECT t.game_name, t.platforms, t.total_sales, b.platform_code AS best_platform
FROM t JOIN b ON t.game_name = b.game_name AND b.rn = 1
"""

PUBLISHER_YOY_GROWTH_SQL = f"""
WITH t AS (
  SELECT p.publisher_name, f.release_year, {money('f.global_sales')} AS sales
  FROM {_F} f JOIN {_P} p ON f.publisher_id = p.publisher_id
  WHERE f.release_year IS NOT NULL GROUP BY 1, 2
)
SELECT a.publisher_name, a.release_year, a.sales, b.sales AS prev_sales,
       CASE WHEN b.sales <> 0 THEN (a.sales - b.sales) * 100.0 / b.sales END AS growth_pct
FROM t a LEFT JOIN t b ON a.publisher_name = b.publisher_name AND b.release_year = a.release_year - 1
"""

PLATFORM_ROLLING_SALES_SQL = f"""
WITH t AS (
  SELECT platform_code, release_year, coalesce({money('global_sales')}, 0.0) AS sales
  FROM {_F} f WHERE release_year IS NOT NULL GROUP BY 1, 2
)
SELECT platform_code, release_year, sales,
       CAST(sum(CAST(sales AS DECIMAL(20,6))) OVER (PARTITION BY platform_code ORDER BY release_year
            RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS rolling_3y
FROM t
"""

SCORE_GAP_BY_GENRE_SQL = f"""
SELECT g.genre_name,
       count(*) FILTER (WHERE critic_score IS NOT NULL AND user_score IS NOT NULL) AS rated,
       avg(critic_score) FILTER (WHERE critic_score IS NOT NULL AND user_score IS NOT NULL) AS avg_critic,
       avg(user_score * 10.0) FILTER (WHERE critic_score IS NOT NULL AND user_score IS NOT NULL) AS avg_user,
       avg(critic_score) FILTER (WHERE critic_score IS NOT NULL AND user_score IS NOT NULL)
         - avg(user_score * 10.0) FILTER (WHERE critic_score IS NOT NULL AND user_score IS NOT NULL) AS gap
FROM {_F} f JOIN {_G} g ON f.genre_id = g.genre_id GROUP BY g.genre_name
"""

PUBLISHER_GENRE_CONCENTRATION_SQL = f"""
WITH t AS (
  SELECT f.genre_id, p.publisher_name, {money('f.global_sales')} AS sales
  FROM {_F} f JOIN {_P} p ON f.publisher_id = p.publisher_id
  WHERE f.genre_id IS NOT NULL AND f.global_sales IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT *, {share('sales', 'sum(sales) OVER (PARTITION BY genre_id)')} AS sh,
         row_number() OVER (PARTITION BY genre_id ORDER BY sales DESC, publisher_name) AS rn
  FROM t
)
SELECT g.genre_name, count(*) AS publishers, sum(sh * sh) AS hhi,
       max(CASE WHEN rn = 1 THEN publisher_name END) AS top_publisher,
       max(CASE WHEN rn = 1 THEN sh END) AS top_share
FROM s JOIN {_G} g ON s.genre_id = g.genre_id GROUP BY g.genre_name
"""

REPORT_SCORE_SALES_CORR_SQL = " UNION ALL ".join(f"""
SELECT '{s}' AS score, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop({s}) > 0 AND var_pop(global_sales) > 0
            THEN corr(CAST({s} AS DOUBLE), global_sales) END AS r
FROM ({FCT_ENRICHED_SQL}) e WHERE {s} IS NOT NULL AND global_sales IS NOT NULL
""" for s in ["metacritic_score", "user_rating", "ratings_count", "average_playtime_hours"])

GENRE_PLAYTIME_STATS_SQL = f"""
WITH g AS (SELECT DISTINCT id, unnest(genres) AS genre FROM ({GAMES_MERGE_SQL}) m),
s AS ({STG_CATALOG_SQL})
SELECT g.genre, count(*) AS games, avg(s.average_playtime_hours) AS avg_playtime,
       max(s.average_playtime_hours) AS max_playtime, avg(s.metacritic_score) AS avg_metacritic,
       avg(s.user_rating) AS avg_rating
FROM g JOIN s ON s.game_id = md5(CAST(g.id AS VARCHAR))
WHERE g.genre IS NOT NULL GROUP BY g.genre
"""

SALES_DUPLICATE_PROFILE_SQL = f"""
WITH kept AS (
  SELECT *, trim(NAME, ' ') AS k_name, trim(PLATFORM, ' ') AS k_platform FROM sales_rows
  WHERE coalesce(trim(NAME, ' ') <> '', false) AND coalesce(trim(PLATFORM, ' ') <> '', false)
), g AS (
  SELECT k_name, k_platform, count(*) AS rows,
         count(DISTINCT (NAME, PLATFORM, YEAR_OF_RELEASE, GENRE, PUBLISHER, NA_SALES, EU_SALES, JP_SALES,
                         OTHER_SALES, GLOBAL_SALES, CRITIC_SCORE, CRITIC_COUNT, USER_SCORE, USER_COUNT,
                         DEVELOPER, RATING)) AS distinct_rows,
         sum(CAST(GLOBAL_SALES AS DECIMAL(20,6))) AS total, count(GLOBAL_SALES) AS valued
  FROM kept GROUP BY 1, 2 HAVING count(*) > 1
), best AS (
  SELECT k_name, k_platform, GLOBAL_SALES AS kept,
         row_number() OVER (PARTITION BY k_name, k_platform ORDER BY GLOBAL_SALES DESC NULLS LAST,
           NAME, PLATFORM, YEAR_OF_RELEASE, GENRE, PUBLISHER, NA_SALES, EU_SALES, JP_SALES, OTHER_SALES,
           GLOBAL_SALES, CRITIC_SCORE, CRITIC_COUNT, USER_SCORE, USER_COUNT, DEVELOPER, RATING) AS rn
  FROM kept
)
SELECT g.k_name AS game_name, g.k_platform AS platform, g.rows, g.distinct_rows,
       b.kept AS kept_global_sales,
       CAST(CASE WHEN b.kept IS NULL THEN g.total
                 WHEN g.valued > 1 THEN g.total - CAST(b.kept AS DECIMAL(20,6)) END AS DOUBLE)
         AS dropped_global_sales
FROM g JOIN best b ON g.k_name = b.k_name AND g.k_platform = b.k_platform AND b.rn = 1
"""


def _profile_row(column: str, text: bool) -> str:
    blank = f"count(*) FILTER (WHERE {column} IS NOT NULL AND trim({column}, ' ') = '')" if text else "0"
    x = column
    invalid = {
        "YEAR_OF_RELEASE": f"isnan({x}) OR {x} <> floor({x}) OR {x} < 1950 OR {x} > 2030",
        "CRITIC_SCORE": f"isnan({x}) OR {x} < 0 OR {x} > 100",
        "CRITIC_COUNT": f"isnan({x}) OR {x} < 0 OR {x} <> floor({x})",
        "USER_COUNT": f"isnan({x}) OR {x} < 0 OR {x} <> floor({x})",
        "USER_SCORE": (f"trim({x}, ' ') <> '' AND NOT coalesce(regexp_full_match(trim({x}, ' '), "
                       f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') AND TRY_CAST(trim({x}, ' ') AS DOUBLE) "
                       f"BETWEEN 0 AND 10, false)"),
        "PLATFORM": (f"trim({x}, ' ') <> '' AND trim({x}, ' ') NOT IN "
                     f"(SELECT platform_code FROM platform_lookup)"),
    }.get(column)
    if column in ("NA_SALES", "EU_SALES", "JP_SALES", "OTHER_SALES", "GLOBAL_SALES"):
        invalid = f"isnan({x}) OR {x} < 0"
    inv = f"count(*) FILTER (WHERE {x} IS NOT NULL AND ({invalid}))" if invalid else "0"
    return (f"SELECT '{column}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {x} IS NULL) "
            f"AS nulls, CAST({blank} AS BIGINT) AS blanks, CAST({inv} AS BIGINT) AS invalid FROM sales_rows")


_TEXT = {"NAME", "PLATFORM", "GENRE", "PUBLISHER", "USER_SCORE", "DEVELOPER", "RATING"}
COLUMN_VALUE_PROFILE_SQL = " UNION ALL ".join(
    _profile_row(c, c in _TEXT) for c in [
        "NAME", "PLATFORM", "YEAR_OF_RELEASE", "GENRE", "PUBLISHER", "NA_SALES", "EU_SALES",
        "JP_SALES", "OTHER_SALES", "GLOBAL_SALES", "CRITIC_SCORE", "CRITIC_COUNT", "USER_SCORE",
        "USER_COUNT", "DEVELOPER", "RATING"])
