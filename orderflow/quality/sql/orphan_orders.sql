SELECT DISTINCT * FROM order_items ANTI JOIN order_events USING (order_id)
