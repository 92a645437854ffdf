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
        generate_subscripts(raw_lines, 1)::BIGINT AS line_no,
        regexp_replace(unnest(raw_lines), '\r$', '') AS line_text
    FROM files
)
SELECT
    *,
    len([word FOR word IN regexp_extract_all(line_text, '[A-Za-z0-9_]+') IF lower(word) = 'static']) AS n_matches,
    lag(line_text) OVER by_line AS line_before,
    lead(line_text) OVER by_line AS line_after
FROM lines
WINDOW by_line AS (PARTITION BY repo_id, path ORDER BY line_no)
QUALIFY n_matches > 0
