WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY pushed_at, change_id) AS number
    FROM (SELECT DISTINCT change_id, repo_id, path, pushed_at FROM file_changes WHERE path IS NOT NULL)
),
uses AS (
    SELECT number, lag(number) OVER history AS last_number, min(number) OVER history AS file
    FROM numbered
    WINDOW history AS (PARTITION BY repo_id, path ORDER BY number)
),
distances AS (
    SELECT CASE WHEN own.last_number IS NOT NULL THEN count(DISTINCT other.file) END AS distance
    FROM uses AS own LEFT JOIN uses AS other ON other.number > own.last_number AND other.number < own.number
    GROUP BY own.number, own.last_number
),
sizes AS (
    SELECT 1::BIGINT << power AS cached_files
    FROM range(62) AS powers (power)
    WHERE power = 0 OR cached_files // 2 <= (SELECT max(distance) FROM distances)
)
SELECT
    cached_files, count(*) FILTER (distance < cached_files) AS n_hits, count(*) - n_hits AS n_misses,
    n_hits / count(*) AS hit_share
FROM sizes, distances
GROUP BY cached_files
