-- uses: readable_events
SELECT order_id, store_id, customer_id, event_seq, op, status_norm, event_ts_parsed FROM readable_events
