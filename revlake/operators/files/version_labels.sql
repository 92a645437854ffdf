WITH files AS (
    SELECT repo_id, path, string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS raw_lines
    FROM repo_files
    WHERE path IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id, path ORDER BY captured_at DESC, file_id DESC) = 1
),
lines AS (
    SELECT
        repo_id,
        path,
        generate_subscripts(raw_lines, 1) AS line_no,
        trim(unnest(raw_lines), ' ' || chr(9) || chr(13)) AS line
    FROM files
),
marked AS (
    SELECT *, regexp_full_match(line, '[vV][0-9]{1,9}\.[0-9]{1,9}') AS is_label FROM lines
),
carried AS (
    SELECT
        *,
        last_value(CASE WHEN line <> '' AND NOT is_label THEN line END IGNORE NULLS)
            OVER (PARTITION BY repo_id, path ORDER BY line_no) AS labelled_text
    FROM marked
)
SELECT
    repo_id,
    path,
    line_no::BIGINT AS line_no,
    split_part(line[2:], '.', 1)::INTEGER AS major,
    split_part(line, '.', 2)::INTEGER AS minor,
    labelled_text
FROM carried
WHERE is_label
