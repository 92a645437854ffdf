WITH files AS (
    SELECT repo_id, path, content
    FROM repo_files
    WHERE path IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id, path ORDER BY captured_at DESC, file_id DESC) = 1
)
SELECT
    repo_id,
    owner_name,
    repo_name,
    count(path) AS n_files,
    count(content) AS n_text_files,
    coalesce(sum(len(string_split(content, chr(10)))), 0)::BIGINT AS n_lines,
    coalesce(sum(strlen(content)), 0)::BIGINT AS n_bytes
FROM repos FULL JOIN files USING (repo_id)
GROUP BY ALL
