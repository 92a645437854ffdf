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
periods AS (
    SELECT *, lead(revised_at) OVER (PARTITION BY repo_id, path ORDER BY revised_at, is_change, id) AS replaced_at
    FROM revisions
),
by_month AS (
    SELECT *, unnest((SELECT list(DISTINCT date_trunc('month', pushed_at)::DATE) FROM file_changes)) AS month_start
    FROM periods
),
standings AS (
    SELECT
        repo_id,
        month_start,
        count(*) FILTER (is_present) AS n_files,
        coalesce(sum(strlen(content)) FILTER (is_present), 0)::BIGINT AS n_bytes
    FROM (
        SELECT
            *,
            NOT is_delete
                AND revised_at < month_start + INTERVAL 1 MONTH
                AND coalesce(replaced_at >= month_start + INTERVAL 1 MONTH, true) AS is_present
        FROM by_month
    )
    GROUP BY repo_id, month_start
)
SELECT *, n_bytes - lag(n_bytes) OVER (PARTITION BY repo_id ORDER BY month_start) AS growth_bytes
FROM standings
