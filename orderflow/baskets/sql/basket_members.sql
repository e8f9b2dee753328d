-- uses: order_model
SELECT DISTINCT order_id, product_id
FROM order_items JOIN order_model USING (order_id)
WHERE current_status = 'completed' AND product_id IS NOT NULL
