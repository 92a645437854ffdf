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
counted AS (
    SELECT
        *,
        len([
            word FOR word IN regexp_extract_all(coalesce(content, ''), '[A-Za-z0-9_]+') IF lower(word) = 'static'
        ]) AS new_matches
    FROM revisions
)
SELECT
    id AS change_id,
    repo_id,
    path,
    revised_at AS committed_at,
    lag(new_matches, 1, 0) OVER (PARTITION BY repo_id, path ORDER BY revised_at, is_change, id) AS old_matches,
    new_matches
FROM counted
QUALIFY is_change AND old_matches <> new_matches
