-- uses: clean_order_items
SELECT * FROM clean_order_items WHERE is_orphan_product OR quantity = 0 OR unit_price <= 0
