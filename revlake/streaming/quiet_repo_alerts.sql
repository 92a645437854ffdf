SELECT
    repo_id, pushed_at AS quiet_since, pushed_at + INTERVAL 14 DAYS AS alert_at,
    lead(pushed_at) OVER (PARTITION BY repo_id ORDER BY pushed_at) AS resumed_at
FROM (SELECT DISTINCT repo_id, pushed_at FROM file_changes)
QUALIFY alert_at <= (SELECT max(pushed_at) FROM file_changes) AND (resumed_at IS NULL OR resumed_at >= alert_at)
