WITH revisions AS (
    SELECT repo_id, path, captured_at AS revised_at, false AS is_change, file_id AS id, false AS is_delete, content
    FROM repo_files
    WHERE path IS NOT NULL
    UNION
    SELECT
        repo_id, path, committed_at, true, change_id, change_type = 'delete',
        CASE WHEN change_type <> 'delete' THEN content END
    FROM file_changes
    WHERE path IS NOT NULL AND committed_at IS NOT NULL AND change_type IN ('add', 'edit', 'delete')
),
snapshots AS (
    SELECT side, repo_id, path, content
    FROM revisions
    JOIN (VALUES ('old', TIMESTAMP '2025-02-01'), ('new', TIMESTAMP '2025-05-01')) AS moments (side, moment)
        ON revised_at < moment
    QUALIFY NOT is_delete
        AND row_number() OVER (PARTITION BY side, repo_id, path ORDER BY revised_at DESC, is_change DESC, id DESC) = 1
)
SELECT
    repo_id,
    path,
    CASE WHEN earlier.side IS NULL THEN 'added' WHEN later.side IS NULL THEN 'deleted' ELSE 'modified' END AS status,
    strlen(earlier.content) AS old_bytes,
    strlen(later.content) AS new_bytes
FROM (SELECT * FROM snapshots WHERE side = 'old') AS earlier
FULL JOIN (SELECT * FROM snapshots WHERE side = 'new') AS later USING (repo_id, path)
WHERE earlier.side IS NULL OR later.side IS NULL OR earlier.content IS DISTINCT FROM later.content
