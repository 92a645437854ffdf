-- DuckDB lowers one letter at a time, so this holds for paths without a capital sigma or a dotted capital I.
WITH files AS (
    SELECT DISTINCT repo_id, path, lower(nfc_normalize(path)) AS folded_path FROM repo_files WHERE path IS NOT NULL
),
collisions AS (
    SELECT
        repo_id,
        folded_path,
        count(*) AS n_paths,
        CASE
            WHEN count(DISTINCT nfc_normalize(path)) = 1 THEN 'unicode_form'
            WHEN count(DISTINCT lower(path)) = 1 THEN 'case'
            ELSE 'both'
        END AS kind
    FROM files
    GROUP BY repo_id, folded_path
    HAVING count(*) > 1
)
SELECT repo_id, path, folded_path, n_paths, kind
FROM files JOIN collisions USING (repo_id, folded_path)
