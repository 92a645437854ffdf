WITH changes AS (
    SELECT
        change_id,
        repo_id,
        path,
        committed_at,
        pushed_at,
        CASE
            WHEN path IS NULL OR list_has_any(string_split(path, '/'), ['', '.', '..']) THEN 'bad_path'
            WHEN change_type IS NULL OR change_type NOT IN ('add', 'edit', 'delete') THEN 'bad_type'
            WHEN committed_at IS NULL THEN 'no_time'
            ELSE 'loaded'
        END AS status,
        count(*) AS n_deliveries
    FROM file_changes
    GROUP BY ALL
)
SELECT
    change_id,
    repo_id,
    pushed_at::DATE AS push_day,
    status,
    n_deliveries,
    status = 'loaded' AND EXISTS (
        SELECT 1
        FROM changes AS other
        WHERE other.status = 'loaded'
            AND other.repo_id = own.repo_id
            AND other.path = own.path
            AND other.pushed_at < own.pushed_at
            AND other.committed_at > own.committed_at
    ) AS out_of_order
FROM changes AS own
