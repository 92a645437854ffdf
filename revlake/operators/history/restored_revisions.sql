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
numbered AS (
    SELECT
        *,
        row_number() OVER history AS revision_no,
        lag(content) OVER history AS old_content,
        lag(is_delete) OVER history AS was_deleted
    FROM revisions
    WINDOW history AS (PARTITION BY repo_id, path ORDER BY revised_at, is_change, id)
)
SELECT
    later.id AS change_id,
    repo_id,
    path,
    CASE WHEN later.was_deleted THEN 'undelete' ELSE 'revert' END AS kind,
    CASE WHEN earlier.is_change THEN earlier.id END AS restored_change_id,
    later.revision_no - earlier.revision_no - 1 AS n_undone
FROM numbered AS later JOIN numbered AS earlier USING (repo_id, path, content)
WHERE later.is_change AND earlier.revision_no < later.revision_no AND content IS DISTINCT FROM later.old_content
QUALIFY row_number() OVER (PARTITION BY later.id ORDER BY earlier.revision_no DESC) = 1
