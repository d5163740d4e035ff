-- Each page's host and path, and the longest rule that fits with its verdict.
WITH rules (verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
),
addresses AS (
    SELECT page_id, if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS address FROM pages
),
bare AS (SELECT page_id, split_part(split_part(address, '?', 1), '#', 1) AS address FROM addresses),
parsed AS (
    SELECT
        page_id,
        translate(
            split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        address[length(split_part(address, '/', 1)) + 1:] AS path
    FROM bare
)
SELECT page_id, parsed.host, parsed.path, rules.host || rules.path AS rule, verdict
FROM parsed
LEFT JOIN rules
    ON ends_with('.' || parsed.host, '.' || rules.host) AND starts_with(parsed.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
