WITH keyed AS (
    SELECT 'order_events' AS table_name, order_id || '#' || event_seq AS key_value, count(*) AS copies
    FROM order_events GROUP BY order_id, store_id, customer_id, event_seq, event_ts, op, order_status
    UNION ALL
    SELECT 'order_items', order_item_id, copies FROM (SELECT *, count(*) AS copies FROM order_items GROUP BY ALL)
    UNION ALL
    SELECT 'products', product_id, copies FROM (SELECT *, count(*) AS copies FROM products GROUP BY ALL)
    UNION ALL
    SELECT 'stores', store_id, copies FROM (SELECT *, count(*) AS copies FROM stores GROUP BY ALL)
)
SELECT table_name, key_value, sum(copies)::BIGINT AS row_count, count(*) AS version_count
FROM keyed
GROUP BY ALL
HAVING row_count > 1
