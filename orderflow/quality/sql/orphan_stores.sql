-- uses: order_model
SELECT order_id, store_id, current_status, create_month FROM order_model ANTI JOIN stores USING (store_id)
