WITH readmes AS (
    SELECT
        repo_id,
        path AS readme_path,
        [
            trim(line, ' ' || chr(9) || chr(13))
            FOR line IN string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10))
        ] AS lines
    FROM repo_files
    WHERE translate(path, 'READM', 'readm') = 'readme.md'
    QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY captured_at DESC, file_id DESC) = 1
)
SELECT
    repo_id,
    repo_name,
    readme_path,
    trim(substr([line FOR line IN lines IF starts_with(line, '# ')][1], 2), ' ' || chr(9) || chr(13)) AS title,
    [line FOR line IN lines IF line <> '' AND NOT starts_with(line, '#')][1] AS description
FROM repos LEFT JOIN readmes USING (repo_id)
