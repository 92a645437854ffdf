SELECT
    repo_id,
    row_number() OVER log AS commit_no,
    committed_at,
    pushed_at,
    count(*) AS n_changes,
    count(DISTINCT path) AS n_files,
    count(*) FILTER (change_type = 'add') AS n_adds,
    count(*) FILTER (change_type = 'edit') AS n_edits,
    count(*) FILTER (change_type = 'delete') AS n_deletes,
    (epoch_us(committed_at) - epoch_us(lag(committed_at) OVER log)) // 1000000 AS gap_seconds
FROM (SELECT DISTINCT * FROM file_changes WHERE committed_at IS NOT NULL)
GROUP BY repo_id, committed_at, pushed_at
WINDOW log AS (PARTITION BY repo_id ORDER BY committed_at, pushed_at)
