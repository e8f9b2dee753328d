SELECT order_id, CASE create_count WHEN 0 THEN 'missing' WHEN 1 THEN 'not_first' ELSE 'multiple' END AS violation,
    create_count, first_create_seq
FROM (
    SELECT order_id, count(*) FILTER (op = 'c') AS create_count, min(event_seq) FILTER (op = 'c') AS first_create_seq
    FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM order_events)
    GROUP BY ALL
)
WHERE create_count <> 1 OR first_create_seq <> 1
