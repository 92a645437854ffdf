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
judged AS (
    SELECT
        repo_id, content,
        revised_at >= TIMESTAMP '2025-04-01' OR NOT is_delete AND row_number() OVER (
            PARTITION BY repo_id, path, revised_at < TIMESTAMP '2025-04-01'
            ORDER BY revised_at DESC, is_change DESC, id DESC
        ) = 1 AS is_kept
    FROM revisions
),
texts AS (
    SELECT repo_id, content, count(*) FILTER (is_kept) AS n_holders, count(*) FILTER (NOT is_kept) AS n_others
    FROM judged
    GROUP BY ALL
)
SELECT
    repo_id,
    sum(n_holders)::BIGINT AS n_kept,
    sum(n_others)::BIGINT AS n_expired,
    count(content) FILTER (n_holders > 0) AS n_texts_kept,
    count(content) FILTER (n_holders = 0) AS n_texts_freed,
    coalesce(sum(strlen(content)) FILTER (n_holders > 0), 0)::BIGINT AS kept_bytes,
    coalesce(sum(strlen(content)) FILTER (n_holders = 0), 0)::BIGINT AS freed_bytes
FROM texts
GROUP BY repo_id
