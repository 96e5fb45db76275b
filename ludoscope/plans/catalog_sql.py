"""Reference SQL (DuckDB dialect) for the catalogue models, as independent checks.

Each constant is one SELECT over the raw ``game_records`` view.
"""

FLAT_RECORDS_SQL = """
SELECT id, name, slug, released, rating, rating_top, ratings_count, metacritic, playtime, updated,
       esrb_rating.name AS esrb_rating,
       coalesce(list_transform(genres, lambda g: g.name), CAST([] AS VARCHAR[])) AS genres,
       coalesce(list_transform(parent_platforms, lambda p: p.platform.name), CAST([] AS VARCHAR[])) AS platforms,
       load_id, loaded_at, page, position,
       TRY_CAST(updated AS TIMESTAMPTZ) AS upd
FROM game_records
"""

# Records equal in load, change time and position are told apart by their
# fields, greatest first with nulls lowest.
_PAYLOAD_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "name", "slug", "released", "rating", "rating_top", "ratings_count", "metacritic", "playtime",
    "updated", "esrb_rating", "genres", "platforms"])

GAMES_MERGE_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, load_id DESC,
                               upd DESC NULLS LAST, page DESC, position DESC,
                               {_PAYLOAD_DESC}) AS rn
  FROM ({FLAT_RECORDS_SQL}) f
)
SELECT id, name, slug, released, rating, rating_top, ratings_count, metacritic, playtime, updated,
       esrb_rating, genres, platforms, load_id
FROM ranked WHERE rn = 1
"""

STG_CATALOG_SQL = f"""
SELECT md5(CAST(id AS VARCHAR)) AS game_id,
       trim(name, ' ') AS game_name,
       slug AS game_slug,
       trim(esrb_rating, ' ') AS esrb_rating,
       TRY_CAST(released AS DATE) AS release_date,
       CASE WHEN metacritic BETWEEN 0 AND 100 THEN metacritic END AS metacritic_score,
       rating AS user_rating,
       rating_top AS max_user_rating,
       ratings_count,
       CASE WHEN playtime <= 8760 THEN playtime END AS average_playtime_hours,
       CAST(TRY_CAST(updated AS TIMESTAMPTZ) AS TIMESTAMP) AS updated_at
FROM ({GAMES_MERGE_SQL}) g
WHERE coalesce(trim(name, ' ') <> '', false) AND playtime > 0
"""

FCT_CATALOG_SQL = f"""
SELECT game_id, game_name, game_slug, esrb_rating, release_date,
       CAST(year(release_date) AS INTEGER) AS release_year,
       metacritic_score, user_rating, max_user_rating, ratings_count, average_playtime_hours, updated_at
FROM ({STG_CATALOG_SQL}) s
"""

LOAD_METRICS_SQL = """
SELECT load_id, CAST(min(loaded_at) AS TIMESTAMP) AS loaded_at, count(*) AS records,
       count(DISTINCT id) AS distinct_ids, 13 AS columns
FROM game_records GROUP BY load_id
"""

CHILD_TABLES_SQL = f"""
WITH g AS ({GAMES_MERGE_SQL})
SELECT id AS parent_id, 'genres' AS list_name, CAST(i - 1 AS INTEGER) AS list_idx, genres[i] AS value
FROM g, range(1, len(genres) + 1) t(i)
UNION ALL
SELECT id, 'platforms', CAST(i - 1 AS INTEGER), platforms[i]
FROM g, range(1, len(platforms) + 1) t(i)
"""

# Every pair of games compared by its labels, then the first ten of each game.
SIMILAR_GAMES_SQL = f"""
WITH games AS MATERIALIZED (SELECT * FROM ({STG_CATALOG_SQL}) s),
labels AS MATERIALIZED (
  SELECT DISTINCT game_id, list_name, value
  FROM ({CHILD_TABLES_SQL}) c JOIN games ON game_id = md5(CAST(parent_id AS VARCHAR)) WHERE value IS NOT NULL),
sizes AS (SELECT game_id, count(*) AS n FROM labels GROUP BY game_id),
pairs AS (
  SELECT a.game_id, b.game_id AS other, count(*) AS common
  FROM labels a JOIN labels b ON a.list_name = b.list_name AND a.value = b.value AND a.game_id <> b.game_id
  GROUP BY ALL),
scored AS (
  SELECT p.game_id, other, game_name, ratings_count, common / (x.n + y.n - common) AS similarity
  FROM pairs p JOIN sizes x ON x.game_id = p.game_id JOIN sizes y ON y.game_id = other
  JOIN games g ON g.game_id = other)
SELECT game_id, CAST(row_number() OVER (PARTITION BY game_id ORDER BY similarity DESC,
         ratings_count DESC NULLS LAST, other) AS INTEGER) AS rank,
       other AS similar_game_id, game_name AS similar_game_name, similarity
FROM scored QUALIFY rank <= 10
"""
