-- uses: readable_lines, order_model
WITH buckets AS (
    SELECT unnest([
        'duplicate', 'unknown_order', 'no_create_month', 'other_month', 'deleted', 'refunded', 'voided',
        'not_completed', 'reported'
    ]) AS bucket
), judged AS (
    SELECT order_item_id, net_revenue,
        CASE
            WHEN row_number() OVER (PARTITION BY order_id, product_id, quantity, unit_price, discount_amount) > 1
                THEN 'duplicate'
            WHEN latest_op IS NULL THEN 'unknown_order'
            WHEN create_month IS NULL THEN 'no_create_month'
            WHEN create_month <> DATE '2024-05-01' THEN 'other_month'
            WHEN current_status IN ('deleted', 'refunded', 'voided') THEN current_status
            WHEN current_status = 'completed' THEN 'reported'
            ELSE 'not_completed'
        END AS bucket
    FROM readable_lines LEFT JOIN order_model USING (order_id)
)
SELECT bucket, count(order_item_id) AS row_count, ifnull(sum(net_revenue), 0) AS net_revenue
FROM buckets LEFT JOIN judged USING (bucket)
GROUP BY ALL
