-- Every non-empty line of every file, with its fields; these are null if the quoting is broken.
WITH files AS (
    SELECT *, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines FROM landing_files
), numbered AS (
    SELECT file_name, feed, received_at, unnest(lines) AS raw_line, generate_subscripts(lines, 1) AS line_no FROM files
)
SELECT *,
    CASE WHEN regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS fields
FROM numbered
WHERE raw_line <> ''
