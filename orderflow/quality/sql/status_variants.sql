-- uses: readable_events
SELECT order_status AS raw_status, status_norm, count(*) AS event_count,
    count(*) OVER (PARTITION BY status_norm) AS variant_count
FROM readable_events
GROUP BY order_status, status_norm
