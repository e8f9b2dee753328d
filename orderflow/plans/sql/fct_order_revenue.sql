-- uses: line_model, order_model, catalog_model
SELECT line_model.*, store_id, customer_id, current_status, create_ts, create_month,
    product_name, store_name, state, tenant_id
FROM line_model
JOIN order_model USING (order_id)
LEFT JOIN catalog_model USING (product_id)
LEFT JOIN stores USING (store_id)
