SELECT
    ['owner_month', 'owner', 'month', 'all'][grouping(owner_name, month_start) + 1] AS grain,
    owner_name,
    month_start,
    count(DISTINCT change_id) AS n_changes,
    count(DISTINCT repo_id) AS n_repos,
    count(DISTINCT (repo_id, path)) FILTER (path IS NOT NULL) AS n_files
FROM (SELECT *, date_trunc('month', pushed_at)::DATE AS month_start FROM file_changes)
LEFT JOIN repos USING (repo_id)
GROUP BY CUBE (owner_name, month_start)
HAVING count(*) > 0
