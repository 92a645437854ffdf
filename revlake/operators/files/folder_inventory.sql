WITH files AS (
    SELECT repo_id, string_split(path, '/') AS segments, content
    FROM repo_files
    WHERE path IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id, path ORDER BY captured_at DESC, file_id DESC) = 1
),
placed AS (
    SELECT *, unnest(range(len(segments))) AS depth FROM files
)
SELECT
    repo_id,
    CASE WHEN depth = 0 THEN '' ELSE array_to_string(segments[1:depth], '/') || '/' END AS folder,
    depth::INTEGER AS depth,
    count(*) AS n_files,
    count(*) FILTER (depth = len(segments) - 1) AS n_direct_files,
    coalesce(sum(len(string_split(content, chr(10)))), 0)::BIGINT AS n_lines,
    coalesce(sum(strlen(content)), 0)::BIGINT AS n_bytes
FROM placed
GROUP BY 1, 2, 3
