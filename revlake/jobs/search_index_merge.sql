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
latest AS (
    SELECT repo_id, path, string_split(content, chr(10)) AS lines
    FROM revisions
    QUALIFY row_number() OVER (PARTITION BY repo_id, path ORDER BY revised_at DESC, is_change DESC, id DESC) = 1
),
words AS (
    SELECT repo_id, path, line_no, unnest(regexp_extract_all(line, '[\p{L}\p{M}\p{Nd}_]+')) AS written
    FROM (SELECT repo_id, path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM latest)
)
SELECT
    translate(written, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word, repo_id, path,
    count(*) AS n_hits, min(line_no) AS first_line_no
FROM words
GROUP BY ALL
