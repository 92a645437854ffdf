SELECT
    file_id,
    repo_id,
    path,
    CASE
        WHEN path IS NULL OR list_has_any(string_split(path, '/'), ['', '.', '..']) THEN 'bad_path'
        WHEN row_number() OVER (PARTITION BY repo_id, path ORDER BY captured_at DESC, file_id DESC) > 1
            THEN 'superseded'
        WHEN content IS NULL THEN 'no_text'
        ELSE 'loaded'
    END AS status,
    coalesce(len(string_split(content, chr(10))), 0) AS n_lines,
    coalesce(strlen(content), 0) AS n_bytes,
    sha256(content) AS sha256
FROM (SELECT DISTINCT * FROM repo_files)
