SELECT 'order_events' AS table_name, count(*) AS row_count FROM order_events
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'stores', count(*) FROM stores
