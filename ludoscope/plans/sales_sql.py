"""Reference SQL (DuckDB dialect) for the sales models, as independent checks.

Each constant is one SELECT over the raw tables, registered as views named
``sales_rows`` and ``platform_lookup``. The Spark plans in ``sales`` and
``reports`` are tested against them.
"""

_ORDER_TAIL = ", ".join(f"{c} ASC NULLS LAST" for c in [
    "NAME", "PLATFORM", "YEAR_OF_RELEASE", "GENRE", "PUBLISHER", "NA_SALES", "EU_SALES",
    "JP_SALES", "OTHER_SALES", "GLOBAL_SALES", "CRITIC_SCORE", "CRITIC_COUNT", "USER_SCORE",
    "USER_COUNT", "DEVELOPER", "RATING"])

STG_SALES_SQL = f"""
WITH kept AS (
  SELECT *, trim(NAME, ' ') AS k_name, trim(PLATFORM, ' ') AS k_platform
  FROM sales_rows
  WHERE coalesce(trim(NAME, ' ') <> '', false) AND coalesce(trim(PLATFORM, ' ') <> '', false)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY k_name, k_platform
                               ORDER BY GLOBAL_SALES DESC NULLS LAST, {_ORDER_TAIL}) AS rn
  FROM kept
)
SELECT md5(NAME || '-' || PLATFORM) AS game_platform_id,
       md5(NAME) AS game_id,
       k_name AS game_name,
       k_platform AS platform,
       CAST(round(CASE WHEN NOT isnan(YEAR_OF_RELEASE) THEN YEAR_OF_RELEASE END) AS INTEGER) AS release_year,
       trim(GENRE, ' ') AS genre,
       trim(PUBLISHER, ' ') AS publisher,
       trim(DEVELOPER, ' ') AS developer,
       trim(RATING, ' ') AS esrb_rating,
       NA_SALES AS na_sales, EU_SALES AS eu_sales, JP_SALES AS jp_sales, OTHER_SALES AS other_sales,
       CAST(round(CASE WHEN NOT isnan(CRITIC_SCORE) THEN CRITIC_SCORE END) AS INTEGER) AS critic_score,
       CAST(round(CASE WHEN NOT isnan(CRITIC_COUNT) THEN CRITIC_COUNT END) AS INTEGER) AS critic_count,
       CASE WHEN regexp_full_match(trim(USER_SCORE, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN CAST(trim(USER_SCORE, ' ') AS DOUBLE) END AS user_score,
       CAST(round(CASE WHEN NOT isnan(USER_COUNT) THEN USER_COUNT END) AS INTEGER) AS user_count
FROM ranked WHERE rn = 1
"""

DIM_GENRE_SQL = f"""
SELECT md5(genre) AS genre_id, genre AS genre_name
FROM (SELECT DISTINCT genre FROM ({STG_SALES_SQL}) s WHERE genre <> '') d
"""

DIM_PUBLISHER_SQL = f"""
SELECT md5(publisher) AS publisher_id, publisher AS publisher_name
FROM (SELECT DISTINCT publisher FROM ({STG_SALES_SQL}) s WHERE publisher <> '') d
"""

DIM_PLATFORM_SQL = f"""
SELECT d.platform AS platform_code, l.platform_name, l.manufacturer
FROM (SELECT DISTINCT platform FROM ({STG_SALES_SQL}) s) d
LEFT JOIN platform_lookup l ON l.platform_code = d.platform
"""

FCT_SALES_SQL = f"""
WITH stg AS ({STG_SALES_SQL}),
genre AS ({DIM_GENRE_SQL}),
publisher AS ({DIM_PUBLISHER_SQL}),
platform AS ({DIM_PLATFORM_SQL})
SELECT s.game_platform_id, s.game_id, p.platform_code, p.platform_name, p.manufacturer,
       g.genre_id, pub.publisher_id, s.game_name, s.developer, s.release_year, s.esrb_rating,
       s.na_sales, s.eu_sales, s.jp_sales, s.other_sales,
       CAST(round(CAST(s.na_sales AS DECIMAL(30,10)) + CAST(s.eu_sales AS DECIMAL(30,10))
                  + CAST(s.jp_sales AS DECIMAL(30,10)) + CAST(s.other_sales AS DECIMAL(30,10)), 2)
            AS DOUBLE) AS global_sales,
       s.critic_score, s.critic_count, s.user_score, s.user_count
FROM stg s
LEFT JOIN platform p ON s.platform = p.platform_code
LEFT JOIN genre g ON s.genre = g.genre_name
LEFT JOIN publisher pub ON s.publisher = pub.publisher_name
"""

UNMAPPED_PLATFORMS_SQL = f"""
SELECT platform_code, count(*) AS rows, CAST(sum(CAST(global_sales AS DECIMAL(20,6))) AS DOUBLE) AS global_sales
FROM ({FCT_SALES_SQL}) f
WHERE platform_code NOT IN (SELECT platform_code FROM platform_lookup)
GROUP BY platform_code
"""

SALES_KEY_COLLISIONS_SQL = f"""
SELECT game_name, count(DISTINCT game_id) AS game_ids, count(*) AS rows
FROM ({STG_SALES_SQL}) s GROUP BY game_name HAVING count(DISTINCT game_id) > 1
"""

REPORT_TOTAL_SALES_SQL = f"""
SELECT count(*) AS rows, CAST(sum(CAST(global_sales AS DECIMAL(20,6))) AS DOUBLE) AS total_sales
FROM ({FCT_SALES_SQL}) f
"""

REPORT_TOP_GAMES_SQL = f"""
WITH t AS (
  SELECT game_name, CAST(sum(CAST(global_sales AS DECIMAL(20,6))) AS DOUBLE) AS global_sales
  FROM ({FCT_SALES_SQL}) f GROUP BY game_name
)
SELECT CAST(row_number() OVER (ORDER BY global_sales DESC NULLS LAST, game_name) AS INTEGER) AS rank,
       game_name, global_sales
FROM t ORDER BY global_sales DESC NULLS LAST, game_name LIMIT 10
"""

REPORT_GENRE_SHARE_SQL = f"""
WITH g AS (
  SELECT d.genre_name, CAST(sum(CAST(f.global_sales AS DECIMAL(20,6))) AS DOUBLE) AS sales
  FROM ({FCT_SALES_SQL}) f LEFT JOIN ({DIM_GENRE_SQL}) d ON f.genre_id = d.genre_id
  GROUP BY d.genre_name
)
SELECT genre_name, sales,
       CASE WHEN sum(sales) OVER () <> 0 THEN sales * 100.0 / sum(sales) OVER () END AS pct
FROM g
"""

REPORT_MANUFACTURER_SALES_SQL = f"""
WITH m AS (
  SELECT manufacturer, count(*) AS rows,
         CAST(sum(CAST(global_sales AS DECIMAL(20,6))) AS DOUBLE) AS sales
  FROM ({FCT_SALES_SQL}) f GROUP BY manufacturer
)
SELECT manufacturer, rows, sales,
       CASE WHEN sum(sales) OVER () <> 0 THEN sales * 100.0 / sum(sales) OVER () END AS pct
FROM m
"""

REPORT_REGION_SALES_SQL = f"""
WITH s AS (
  SELECT CAST(sum(CAST(na_sales AS DECIMAL(20,6))) AS DOUBLE) AS na,
         CAST(sum(CAST(eu_sales AS DECIMAL(20,6))) AS DOUBLE) AS eu,
         CAST(sum(CAST(jp_sales AS DECIMAL(20,6))) AS DOUBLE) AS jp,
         CAST(sum(CAST(other_sales AS DECIMAL(20,6))) AS DOUBLE) AS other
  FROM ({FCT_SALES_SQL}) f
), r AS (
  SELECT 'NA' AS region, na AS sales FROM s UNION ALL SELECT 'EU', eu FROM s
  UNION ALL SELECT 'JP', jp FROM s UNION ALL SELECT 'OTHER', other FROM s
)
SELECT region, sales,
       CASE WHEN sum(sales) OVER () <> 0 THEN sales * 100.0 / sum(sales) OVER () END AS pct
FROM r
"""

REPORT_PLATFORM_DOMINANCE_SQL = f"""
WITH p AS (
  SELECT release_year, platform_code, CAST(sum(CAST(global_sales AS DECIMAL(20,6))) AS DOUBLE) AS sales
  FROM ({FCT_SALES_SQL}) f GROUP BY release_year, platform_code
)
SELECT release_year, platform_code, sales,
       CASE WHEN sum(sales) OVER (PARTITION BY release_year) <> 0
            THEN sales * 100.0 / sum(sales) OVER (PARTITION BY release_year) END AS pct,
       CAST(rank() OVER (PARTITION BY release_year ORDER BY sales DESC NULLS LAST) AS INTEGER) AS rank
FROM p
"""
