-- uses: ranked_events
SELECT order_id, store_id, customer_id, event_seq AS latest_event_seq, op AS latest_op,
    resulting_status AS current_status, event_ts_parsed AS latest_event_ts,
    min(created_at) OVER (PARTITION BY order_id) AS create_ts,
    date_trunc('month', create_ts)::DATE AS create_month,
    status_norm AS latest_status
FROM ranked_events
QUALIFY recency = 1
