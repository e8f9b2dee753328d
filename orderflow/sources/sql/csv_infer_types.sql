-- uses: delivered_lines
WITH cells AS (
    SELECT file_name, feed, line_no, len(fields) AS width, generate_subscripts(fields, 1) AS position,
        unnest(fields) AS cell
    FROM delivered_lines
), filled AS (
    SELECT file_name, width, position, cell AS content,
        regexp_extract(cell, '^[[:space:]]*(\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?)[[:space:]]*$', 1) AS time_text
    FROM cells
    WHERE line_no > 1 AND cell IS NOT NULL
)
SELECT file_name, position, feed, cell AS column_name,
    CASE
        WHEN count(content) = 0 THEN 'empty'
        WHEN bool_and(lower(content) IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(regexp_full_match(content, '[+-]?\d+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(content, '[+-]?\d+(\.\d+)?')) THEN 'decimal'
        WHEN bool_and(ifnull(year(try_strptime(time_text, '%Y-%m-%d %H:%M:%S')), 0) > 0) THEN 'timestamp'
        ELSE 'text'
    END AS inferred_type
FROM cells LEFT JOIN filled USING (file_name, width, position)
WHERE line_no = 1
GROUP BY file_name, position, feed, cell
