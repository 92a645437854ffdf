WITH revisions AS (
    SELECT repo_id, path, captured_at AS revised_at, false AS is_change, file_id AS id, false AS is_delete, content
    FROM repo_files
    UNION
    SELECT repo_id, path, committed_at, true, change_id, change_type = 'delete', content
    FROM file_changes
    WHERE committed_at IS NOT NULL AND change_type IN ('add', 'edit', 'delete')
)
SELECT
    repo_id,
    path,
    row_number() OVER history AS revision_no,
    CASE WHEN is_change THEN id END AS change_id,
    content,
    revised_at AS valid_from,
    lead(revised_at) OVER history AS valid_to
FROM revisions
WHERE path IS NOT NULL AND NOT list_has_any(string_split(path, '/'), ['', '.', '..'])
WINDOW history AS (PARTITION BY repo_id, path ORDER BY revised_at, is_change, id)
QUALIFY NOT is_delete
