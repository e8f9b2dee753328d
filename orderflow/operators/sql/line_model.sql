-- uses: readable_lines, catalog_model
SELECT order_item_id, order_id, survivors.product_id, quantity, unit_price, discount_amount,
    ifnull(category, 'Uncategorized') AS category, is_active, catalog_model.product_id IS NULL AS is_orphan_product,
    quantity = 0 AS has_zero_qty, unit_price = 0 AS has_zero_price, unit_price < 0 AS has_negative_price,
    net_revenue, is_discount_imputed
FROM (
    SELECT DISTINCT ON (order_id, product_id, quantity, unit_price, discount_amount) *
    FROM readable_lines
    ORDER BY order_item_id, is_discount_imputed
) AS survivors
LEFT JOIN catalog_model ON survivors.product_id = catalog_model.product_id
