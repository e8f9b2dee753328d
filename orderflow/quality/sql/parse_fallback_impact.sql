-- uses: readable_events
WITH readings AS (
    SELECT true AS reads_both, min(event_ts_parsed) FILTER (op = 'c') AS created FROM readable_events GROUP BY order_id
    UNION ALL
    SELECT false, min(standard_ts) FILTER (op = 'c') FROM readable_events GROUP BY order_id
)
SELECT date_trunc('month', created)::DATE AS create_month, count(*) FILTER (reads_both) AS with_fallback,
    count(*) FILTER (NOT reads_both) AS without_fallback, with_fallback - without_fallback AS orders_lost
FROM readings
GROUP BY 1
