WITH revisions AS (
    SELECT
        'main' AS side, repo_id, path, captured_at AS revised_at, false AS is_change, file_id AS id,
        'add' AS change_type, content
    FROM repo_files
    UNION
    SELECT 'main', repo_id, path, committed_at, true, change_id, change_type, content FROM file_changes
    UNION
    SELECT 'branch', repo_id, path, committed_at, true, change_id, change_type, content FROM branch_changes
),
files AS (
    SELECT * FROM revisions
    WHERE revised_at IS NOT NULL AND change_type IN ('add', 'edit', 'delete')
        AND NOT list_has_any(string_split(path, '/'), ['', '.', '..'])
    QUALIFY change_type <> 'delete'
        AND row_number() OVER (PARTITION BY side, repo_id, path ORDER BY revised_at DESC, is_change DESC, id DESC) = 1
),
compared AS (
    SELECT
        branch.repo_id, branch.path, branch.id AS change_id, count(main.path) AS n_files_before,
        CASE
            WHEN bool_or(starts_with(main.path, branch.path || '/') OR starts_with(branch.path, main.path || '/'))
                THEN 'folder_conflict'
            WHEN count(*) FILTER (main.path = branch.path) = 0 THEN 'added'
            WHEN bool_or(main.path = branch.path AND main.content = branch.content) THEN 'same'
            ELSE 'content_conflict'
        END AS status
    FROM (FROM files WHERE side = 'branch') AS branch LEFT JOIN (FROM files WHERE side = 'main') AS main USING (repo_id)
    GROUP BY ALL
)
SELECT
    repo_id, path, change_id, status, bool_and(status IN ('added', 'same')) OVER repo AS merged,
    n_files_before + if(merged, count(*) FILTER (status = 'added') OVER repo, 0) AS n_files_after
FROM compared
WINDOW repo AS (PARTITION BY repo_id)
