WITH revisions AS (
    SELECT repo_id, path, captured_at AS revised_at, false AS is_change, file_id AS id, content
    FROM repo_files
    WHERE path IS NOT NULL
    UNION
    SELECT repo_id, path, committed_at, true, change_id, CASE WHEN change_type <> 'delete' THEN content END
    FROM file_changes
    WHERE path IS NOT NULL AND committed_at IS NOT NULL AND change_type IN ('add', 'edit', 'delete')
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY repo_id, path ORDER BY revised_at, is_change, id) AS revision_no
    FROM revisions
),
held AS (
    SELECT *, revision_no - row_number() OVER (PARTITION BY repo_id, path, line ORDER BY revision_no) AS run
    FROM (SELECT DISTINCT repo_id, path, revision_no, unnest(string_split(content, chr(10))) AS line FROM numbered)
    WHERE line <> ''
),
lives AS (
    SELECT
        repo_id, path, min(revision_no) AS born_no, max(revision_no) + 1 AS died_no,
        count(*) OVER (PARTITION BY repo_id, path, min(revision_no)) AS n_written
    FROM held
    GROUP BY repo_id, path, line, run
)
SELECT
    death.id AS change_id, lives.repo_id, lives.path, birth.id AS needed_change_id, count(*) AS n_lines,
    count(*) / max(n_written) AS share_undone,
    (epoch_us(death.revised_at) - epoch_us(birth.revised_at)) // 1000000 AS age_seconds
FROM lives
JOIN numbered AS birth ON (birth.repo_id, birth.path, birth.revision_no) = (lives.repo_id, lives.path, born_no)
JOIN numbered AS death ON (death.repo_id, death.path, death.revision_no) = (lives.repo_id, lives.path, died_no)
WHERE birth.is_change AND death.is_change
GROUP BY ALL
