WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 3], ' ') FOR i IN generate_series(1, greatest(len(words) - 3, 1))
    ]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM (SELECT DISTINCT doc_id FROM documents) LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n_shared
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n_shared >= 85 * (x.n_shingles + y.n_shingles - n_shared)
),
components AS (
    WITH RECURSIVE reached (doc_id, other) AS (
        SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other
    )
    SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, n_shingles, component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN components USING (doc_id)
