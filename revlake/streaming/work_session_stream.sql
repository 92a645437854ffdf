WITH changes AS (
    SELECT DISTINCT change_id, repo_id, path, committed_at FROM file_changes WHERE committed_at IS NOT NULL
),
paused AS (
    SELECT
        *,
        committed_at >= lag(committed_at) OVER (PARTITION BY repo_id ORDER BY committed_at) + INTERVAL 30 MINUTE
            AS follows_pause
    FROM changes
),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY repo_id ORDER BY committed_at) AS session_no
    FROM paused
)
SELECT
    repo_id,
    min(committed_at) AS started_at,
    max(committed_at) AS ended_at,
    count(*) AS n_changes,
    count(DISTINCT path) AS n_files
FROM numbered
GROUP BY repo_id, session_no
