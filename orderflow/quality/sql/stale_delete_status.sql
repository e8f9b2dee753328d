-- uses: order_model
SELECT order_id, store_id, latest_event_seq, latest_status AS stale_status, create_month
FROM order_model
WHERE latest_op = 'd' AND latest_status NOT IN ('', 'deleted')
