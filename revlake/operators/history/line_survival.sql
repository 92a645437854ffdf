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
numbered AS (
    SELECT *, row_number() OVER history AS revision_no, lead(revised_at) OVER history AS replaced_at
    FROM revisions
    WHERE revised_at < TIMESTAMP '2025-07-01'
    WINDOW history AS (PARTITION BY repo_id, path ORDER BY revised_at, is_change, id)
),
held AS (
    SELECT *, revision_no - row_number() OVER (PARTITION BY repo_id, path, line ORDER BY revision_no) AS run
    FROM (SELECT DISTINCT * EXCLUDE (content), unnest(string_split(content, chr(10))) AS line FROM numbered)
    WHERE line <> ''
),
lives AS (
    SELECT min(revised_at) AS born_at, last(replaced_at ORDER BY revision_no) AS died_at
    FROM held
    GROUP BY repo_id, path, line, run
    HAVING first(is_change ORDER BY revision_no)
),
ages AS (
    SELECT
        (epoch_us(coalesce(died_at, TIMESTAMP '2025-07-01')) - epoch_us(born_at)) // 86400000000 AS age_days,
        count(died_at) AS n_died, count(*) - count(died_at) AS n_censored
    FROM lives
    GROUP BY age_days
),
risks AS (
    SELECT age_days, (sum(n_died + n_censored) OVER (ORDER BY age_days DESC))::BIGINT AS n_at_risk, n_died, n_censored
    FROM ages
)
SELECT
    *,
    list_reduce(list(1 - n_died / n_at_risk) OVER (ORDER BY age_days), lambda so_far, share: so_far * share) AS survival
FROM risks
