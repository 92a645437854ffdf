SELECT
    repo_id,
    (row_number() OVER (PARTITION BY repo_id ORDER BY count(*) DESC, path))::INTEGER AS place,
    path,
    count(*) AS n_changes,
    count(DISTINCT pushed_at::DATE) AS n_days,
    max(pushed_at) AS last_pushed_at,
    count(*) / (sum(count(*)) OVER (PARTITION BY repo_id))::DOUBLE AS change_share
FROM (SELECT DISTINCT * FROM file_changes WHERE path IS NOT NULL)
GROUP BY repo_id, path
QUALIFY place <= 10
