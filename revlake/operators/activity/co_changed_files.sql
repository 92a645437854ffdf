WITH touches AS (
    SELECT repo_id, committed_at, pushed_at, path, count(*) OVER (PARTITION BY repo_id, path) AS n_commits
    FROM file_changes
    WHERE committed_at IS NOT NULL AND path IS NOT NULL
    GROUP BY repo_id, committed_at, pushed_at, path
)
SELECT
    repo_id,
    a.path AS path_a,
    b.path AS path_b,
    count(*) AS n_together,
    a.n_commits AS n_commits_a,
    b.n_commits AS n_commits_b,
    count(*) / (a.n_commits + b.n_commits - count(*))::DOUBLE AS coupling
FROM touches AS a JOIN touches AS b USING (repo_id, committed_at, pushed_at)
WHERE a.path < b.path
GROUP BY repo_id, a.path, b.path, a.n_commits, b.n_commits
HAVING count(*) > 1
