-- Pages covered by a blocked address, by trying every entry.
WITH addresses AS (
    SELECT 'page' AS kind, page_id AS id, url FROM pages UNION ALL SELECT 'entry', id, url FROM blocked_urls
),
cut AS (
    SELECT kind, id, regexp_replace(regexp_replace(url, '(?s)[?#].*', ''), '(?s)^.*?://', '') AS rest FROM addresses
),
parts AS (
    SELECT kind, id,
           lower(regexp_replace(regexp_replace(regexp_extract(rest, '^[^/]*'), '(?s)^.*@', ''), ':[0-9]+$', '')) AS host,
           rtrim(regexp_replace(rest, '^[^/]*', ''), '/') AS path
    FROM cut
),
entries AS (SELECT DISTINCT host, path FROM parts WHERE kind = 'entry' AND host <> ''),
found AS (
    SELECT p.host, p.path, arg_max(e.host || e.path, length(e.host) * 1000000 + length(e.path)) AS entry
    FROM (SELECT DISTINCT host, path FROM parts WHERE kind = 'page' AND host <> '') p JOIN entries e
      ON (p.host = e.host OR suffix(p.host, '.' || e.host)) AND (p.path = e.path OR starts_with(p.path, e.path || '/'))
    GROUP BY p.host, p.path
)
SELECT id AS page_id, CASE WHEN entry IS NULL THEN 'allowed' ELSE 'blocked' END AS verdict, entry
FROM parts LEFT JOIN found USING (host, path) WHERE kind = 'page'
