WITH files AS (
    SELECT repo_id, content
    FROM repo_files
    WHERE path IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id, path ORDER BY captured_at DESC, file_id DESC) = 1
),
endings AS (
    SELECT
        *,
        regexp_matches(content, '\r\n') AS has_crlf,
        regexp_matches(content, '(^|[^\r])\n') AS has_lf,
        regexp_matches(content, '\r([^\n]|$)') AS has_cr
    FROM files
    WHERE content IS NOT NULL
),
styles AS (
    SELECT
        repo_id,
        CASE
            WHEN has_crlf::INTEGER + has_lf::INTEGER + has_cr::INTEGER > 1 THEN 'mixed'
            WHEN has_crlf THEN 'crlf'
            WHEN has_lf THEN 'lf'
            WHEN has_cr THEN 'cr'
            ELSE 'none'
        END AS style,
        count(*) AS n_files,
        count(*) FILTER (starts_with(content, chr(65279))) AS n_bom,
        count(*) FILTER (regexp_matches(content, '[^\r\n]$')) AS n_unterminated
    FROM endings
    GROUP BY 1, 2
)
SELECT
    *,
    style IN ('lf', 'crlf', 'cr') AND 1 = row_number() OVER (
        PARTITION BY repo_id, style IN ('lf', 'crlf', 'cr')
        ORDER BY n_files DESC, list_position(['lf', 'crlf', 'cr'], style)
    ) AS is_usual
FROM styles
