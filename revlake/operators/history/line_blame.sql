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
aged AS (
    SELECT
        *,
        string_split(content, chr(10)) AS lines,
        row_number() OVER (PARTITION BY repo_id, path ORDER BY revised_at DESC, is_change DESC, id DESC) AS age
    FROM revisions
),
held AS (
    SELECT repo_id, path, age, unnest(lines) AS line, generate_subscripts(lines, 1)::BIGINT AS line_no FROM aged
),
unbroken AS (
    -- Counting back from the last revision, a line's run is unbroken while no age has been skipped.
    SELECT repo_id, path, line, age
    FROM held
    QUALIFY age = dense_rank() OVER (PARTITION BY repo_id, path, line ORDER BY age)
),
origins AS (
    SELECT repo_id, path, line, max(age) AS age FROM unbroken GROUP BY ALL
)
SELECT repo_id, path, line_no, CASE WHEN is_change THEN id END AS origin_change_id, revised_at AS origin_at
FROM (SELECT repo_id, path, line, line_no FROM held WHERE age = 1)
JOIN origins USING (repo_id, path, line)
JOIN aged USING (repo_id, path, age)
