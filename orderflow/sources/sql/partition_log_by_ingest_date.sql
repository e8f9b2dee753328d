SELECT ingested_at::DATE AS ingest_date, count(*) AS event_count, count(DISTINCT order_id) AS order_count,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM order_events
GROUP BY ALL
