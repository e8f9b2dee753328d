SELECT * FROM order_events WHERE ingested_at > TIMESTAMP '2024-06-01'
