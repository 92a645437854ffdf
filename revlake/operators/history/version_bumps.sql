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
        ]) AS later
    FROM stripped
),
compared AS (
    SELECT *, lag(later) OVER (PARTITION BY repo_id, path ORDER BY revised_at, is_change, id) AS earlier FROM versions
)
SELECT
    id AS change_id,
    repo_id,
    path,
    earlier[1] || '.' || earlier[2] AS old_version,
    later[1] || '.' || later[2] AS new_version,
    CASE
        WHEN earlier IS NULL THEN 'introduced'
        WHEN later IS NULL THEN 'removed'
        WHEN later < earlier THEN 'lowered'
        WHEN later[1] > earlier[1] THEN 'major'
        ELSE 'minor'
    END AS kind
FROM compared
WHERE is_change AND later IS DISTINCT FROM earlier
