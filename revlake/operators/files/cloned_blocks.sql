WITH files AS (
    SELECT repo_id, path, string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS pieces
    FROM branch_changes
    WHERE path IS NOT NULL AND committed_at IS NOT NULL AND change_type IN ('add', 'edit', 'delete')
    QUALIFY change_type <> 'delete'
        AND row_number() OVER (PARTITION BY repo_id, path ORDER BY committed_at DESC, change_id DESC) = 1
),
lines AS (
    SELECT repo_id, path, line_no, trim(piece, ' ' || chr(9) || chr(13)) AS line
    FROM (SELECT repo_id, path, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS line_no FROM files)
    WHERE line <> ''
),
runs AS (
    SELECT
        repo_id, path, line_no, row_number() OVER five AS place, max(line_no) OVER five AS last_line_no,
        list(line) OVER five AS run
    FROM lines
    WINDOW five AS (PARTITION BY repo_id, path ORDER BY line_no ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY len(run) = 5
),
shared AS (
    SELECT
        repo_id, own.path, own.place, own.line_no, own.last_line_no,
        min({'path': other.path, 'line_no': other.line_no}) AS least_other
    FROM runs AS own JOIN runs AS other USING (repo_id, run)
    WHERE own.path <> other.path
    GROUP BY ALL
),
chained AS (
    SELECT *, count(*) FILTER (step > 4) OVER (PARTITION BY repo_id, path ORDER BY place) AS block
    FROM (SELECT *, place - lag(place) OVER (PARTITION BY repo_id, path ORDER BY place) AS step FROM shared)
)
SELECT
    repo_id, path, min(line_no) AS first_line_no, max(last_line_no) AS last_line_no,
    max(place) - min(place) + 5 AS n_lines,
    arg_min(least_other.path, place) AS other_path, arg_min(least_other.line_no, place) AS other_line_no
FROM chained
GROUP BY repo_id, path, block
