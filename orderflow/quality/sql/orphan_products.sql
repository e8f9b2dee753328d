SELECT DISTINCT * FROM order_items ANTI JOIN products USING (product_id)
