-- uses: fct_order_revenue
SELECT 'bronze' AS layer, 'order_events' AS table_name, count(*) AS row_count, NULL AS net_revenue FROM order_events
UNION ALL SELECT 'bronze', 'order_items', count(*), NULL FROM order_items
UNION ALL SELECT 'bronze', 'products', count(*), NULL FROM products
UNION ALL SELECT 'bronze', 'stores', count(*), NULL FROM stores
UNION ALL SELECT 'silver', 'stg_current_orders', count(*), NULL FROM order_model
UNION ALL SELECT 'silver', 'stg_order_items', count(*), ifnull(sum(net_revenue), 0) FROM line_model
UNION ALL SELECT 'gold', 'fct_order_revenue', count(*), ifnull(sum(net_revenue), 0) FROM fct_order_revenue
