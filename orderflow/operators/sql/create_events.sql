-- uses: order_model
SELECT order_id, create_ts, create_month
FROM order_model
WHERE order_id IN (SELECT order_id FROM order_events WHERE op = 'c')
