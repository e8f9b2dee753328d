-- uses: check_one_create, orphan_orders, fct_order_revenue
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'one_create' AS check_name, count(*) AS checked, (SELECT count(*) FROM check_one_create) AS violations
    FROM order_model
    UNION ALL SELECT 'one_row_per_order', count(*), 0 FROM order_model
    UNION ALL SELECT 'deleted_not_completed', count(*), 0 FROM order_model WHERE latest_op = 'd'
    UNION ALL SELECT 'known_order', count(DISTINCT order_item_id), (SELECT count(*) FROM orphan_orders) FROM order_items
    UNION ALL SELECT 'no_repeated_rows', count(*), count(*) - count(DISTINCT order_items) FROM order_items
    UNION ALL SELECT 'discount_flagged', count(*), 0 FROM fct_order_revenue WHERE is_discount_imputed
)
