WITH RECURSIVE counted AS (
    SELECT * FROM branch_changes
    WHERE path IS NOT NULL AND committed_at IS NOT NULL AND change_type IN ('add', 'edit', 'delete')
    QUALIFY row_number() OVER (PARTITION BY repo_id, path, committed_at, pushed_at ORDER BY change_id DESC) = 1
),
continued AS (
    SELECT
        *,
        CASE WHEN change_type <> 'add' AND lag(change_type) OVER history <> 'delete'
            THEN lag(change_id) OVER history END AS parent_id,
        CASE WHEN change_type = 'add' THEN content
            WHEN change_type = 'delete' AND lag(change_type) OVER history <> 'delete'
            THEN lag(content) OVER history END AS text
    FROM counted
    WINDOW history AS (PARTITION BY repo_id, path ORDER BY committed_at, pushed_at)
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY repo_id, committed_at, pushed_at, text, change_type ORDER BY path) AS place
    FROM continued
),
renames AS (
    SELECT
        repo_id, committed_at, deleted.change_id AS delete_change_id, added.change_id AS add_change_id,
        deleted.path AS old_path, added.path AS new_path
    FROM numbered AS deleted JOIN numbered AS added USING (repo_id, committed_at, pushed_at, text, place)
    WHERE deleted.change_type = 'delete' AND added.change_type = 'add'
),
linked AS MATERIALIZED (
    SELECT
        change_id, continued.repo_id, path, coalesce(parent_id, delete_change_id) AS parent_id,
        (delete_change_id IS NOT NULL)::BIGINT AS is_rename
    FROM continued LEFT JOIN renames ON change_id = add_change_id
),
chains AS (
    SELECT change_id, repo_id, path, change_id AS origin_change_id, 0 AS step, is_rename AS n_renames
    FROM linked WHERE parent_id IS NULL
    UNION ALL
    SELECT linked.change_id, linked.repo_id, linked.path, origin_change_id, step + 1, n_renames + is_rename
    FROM chains JOIN linked ON linked.parent_id = chains.change_id
)
SELECT
    change_id, repo_id, path, origin_change_id,
    arg_max(path, step) OVER (PARTITION BY origin_change_id) AS latest_path, n_renames
FROM chains
