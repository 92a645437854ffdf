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
stripped AS (
    SELECT
        *,
        [
            trim(line, ' ' || chr(9) || chr(13))
            FOR line IN string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10))
        ] AS lines
    FROM revisions
),
versions AS (
    SELECT
        *,
        list_max([
            string_split(line[2:], '.')::INTEGER[]
            FOR line IN lines IF regexp_full_match(line, '[vV][0-9]{1,9}\.[0-9]{1,9}')
        ]) AS label
    FROM stripped
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY repo_id, path ORDER BY revised_at, is_change, id) AS place FROM versions
),
ends AS (
    SELECT *
    FROM numbered AS own
    WHERE is_delete OR label IS NOT NULL AND NOT EXISTS (
        FROM numbered AS other
        WHERE other.repo_id = own.repo_id AND other.path = own.path AND other.place < own.place
            AND other.label >= own.label
    )
)
SELECT
    work.id AS change_id,
    work.repo_id,
    work.path,
    CASE WHEN ends.id IS NULL THEN 'pending' WHEN ends.is_delete THEN 'abandoned' ELSE 'released' END AS status,
    ends.label[1] || '.' || ends.label[2] AS version,
    CASE WHEN ends.is_change AND NOT ends.is_delete THEN ends.id END AS release_change_id,
    CASE WHEN NOT ends.is_delete THEN ends.revised_at END AS released_at,
    (epoch_us(released_at) - epoch_us(work.revised_at)) // 1000000 AS lead_seconds
FROM numbered AS work
ASOF LEFT JOIN ends ON work.repo_id = ends.repo_id AND work.path = ends.path AND work.place <= ends.place
WHERE work.is_change AND NOT work.is_delete
