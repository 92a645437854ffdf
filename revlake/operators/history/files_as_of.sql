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
)
SELECT repo_id, path, content, revised_at, CASE WHEN is_change THEN id END AS change_id
FROM revisions
WHERE revised_at < TIMESTAMP '2025-05-01'
QUALIFY NOT is_delete
    AND row_number() OVER (PARTITION BY repo_id, path ORDER BY revised_at DESC, is_change DESC, id DESC) = 1
