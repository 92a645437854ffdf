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
labels AS (
    SELECT repo_id, path, line_no, string_split(line[2:], '.')::INTEGER[] AS version
    FROM lines
    WHERE regexp_full_match(line, '[vV][0-9]{1,9}\.[0-9]{1,9}')
),
compared AS (
    SELECT *, version < lag(version) OVER (PARTITION BY repo_id, path ORDER BY line_no) AS steps_back FROM labels
)
SELECT
    repo_id,
    path,
    count(*) AS n_labels,
    count(DISTINCT version) AS n_versions,
    max(version)[1] AS top_major,
    max(version)[2] AS top_minor,
    count(*) FILTER (steps_back) AS n_steps_back
FROM compared
GROUP BY repo_id, path
