SELECT
    source,
    count(*) AS n_docs,
    coalesce(sum(len(string_split(text, chr(10)))), 0)::BIGINT AS n_lines,
    coalesce(sum(strlen(text)), 0)::BIGINT AS n_bytes
FROM documents
GROUP BY source
