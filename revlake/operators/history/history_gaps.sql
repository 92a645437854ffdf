WITH revisions AS (
    SELECT repo_id, path, captured_at AS revised_at, false AS is_change, file_id AS id, 'capture' AS change_type
    FROM repo_files
    WHERE path IS NOT NULL
    UNION
    SELECT repo_id, path, committed_at, true, change_id, change_type
    FROM file_changes
    WHERE path IS NOT NULL AND committed_at IS NOT NULL AND change_type IN ('add', 'edit', 'delete')
),
compared AS (
    SELECT
        id AS change_id,
        repo_id,
        path,
        change_type,
        CASE lag(change_type, 1, 'none') OVER history
            WHEN 'none' THEN 'unknown' WHEN 'delete' THEN 'deleted' ELSE 'present'
        END AS found,
        lag(revised_at) OVER history AS last_seen_at,
        revised_at AS committed_at
    FROM revisions
    WINDOW history AS (PARTITION BY repo_id, path ORDER BY revised_at, is_change, id)
)
SELECT *
FROM compared
WHERE (change_type = 'add' AND found = 'present') OR (change_type IN ('edit', 'delete') AND found <> 'present')
