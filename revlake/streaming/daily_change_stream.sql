SELECT
    repo_id,
    committed_at::DATE AS commit_day,
    count(*) AS n_changes,
    count(*) FILTER (change_type = 'delete') AS n_deletes,
    coalesce(sum(len(string_split(content, chr(10)))), 0)::BIGINT AS n_lines,
    coalesce(sum(strlen(content)), 0)::BIGINT AS n_bytes
FROM (SELECT DISTINCT * FROM file_changes)
GROUP BY 1, 2
