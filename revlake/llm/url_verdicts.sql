WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
parts AS (
    SELECT page_id, is_page,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)\??([^#]*)', ['host', 'path', 'query']) AS url
    FROM (
        SELECT page_id, true AS is_page, url FROM pages
        UNION ALL
        SELECT NULL, false, if(regexp_matches(url, '^[\w+.-]*://'), url, '://' || url) FROM blocklist
    )
),
parsed AS (
    SELECT page_id, is_page, translate(url.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        url.path AS path,
        rtrim(
            nullif(regexp_replace(string_split(host, '@')[-1], '^www\.|\.?(:80|:443)?$', '', 'g'), '')
            || '/' || coalesce(array_to_string([s FOR s IN string_split(path, '/') IF s <> ''], '/'), '')
            || '?' || coalesce(array_to_string(list_sort([
                p FOR p IN string_split(url.query, '&')
                IF NOT regexp_matches(p, '(?i)^(utm_\w*|gclid|fbclid|msclkid|)(=|$)')
            ]), '&'), ''),
            '?'
        ) AS canonical_url
    FROM parts
),
judged AS (
    SELECT *,
        (
            SELECT arg_max({'rule': r.host || r.path, 'verdict': r.verdict}, length(r.host || r.path)) FROM rules r
            WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
        ) AS fit,
        EXISTS (FROM parsed listed WHERE NOT listed.is_page AND listed.canonical_url = p.canonical_url) AS is_listed
    FROM parsed p
    WHERE is_page
)
SELECT page_id, host, path, fit.rule AS rule, coalesce(fit.verdict, if(is_listed, 'block', 'allow')) AS verdict,
    is_listed, canonical_url
FROM judged
