WITH changes AS (
    SELECT DISTINCT change_id, repo_id, path, committed_at, pushed_at
    FROM file_changes
    WHERE path IS NOT NULL AND committed_at IS NOT NULL AND change_type IN ('add', 'edit', 'delete')
),
pairs AS (
    SELECT
        own.*, other.pushed_at AS other_pushed_at,
        (other.committed_at, other.change_id) > (own.committed_at, own.change_id) AS other_is_newer
    FROM changes AS own JOIN changes AS other USING (repo_id, path)
)
SELECT
    change_id, repo_id, path, committed_at, pushed_at,
    count(*) FILTER (other_is_newer) AS n_overtaking, count(*) FILTER (NOT other_is_newer) AS n_overtaken
FROM pairs
WHERE CASE WHEN other_is_newer THEN other_pushed_at < pushed_at ELSE other_pushed_at > pushed_at END
GROUP BY ALL
