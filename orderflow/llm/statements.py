"""Reference queries for validating corpus results in DuckDB, where plain SQL can express them."""

EXACT_DUPLICATE_GROUPS = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER (PARTITION BY text) AS keep_id,
    count(*) OVER (PARTITION BY text) AS group_size,
    row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) = 1 AS kept,
    sha256(text) AS text_sha256
FROM normalized
"""

# The rule-based part of URL classification. Rule and verdict are null when no rule matches.
RULED_URLS = r"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
parsed AS (
    SELECT
        row_number() OVER () AS row_id,
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page.page_id, page.host, page.path, rules.host || rules.path AS rule, rules.verdict
FROM parsed AS page
LEFT JOIN rules ON ends_with('.' || page.host, '.' || rules.host) AND starts_with(page.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(rules.host || rules.path) DESC) = 1
"""
