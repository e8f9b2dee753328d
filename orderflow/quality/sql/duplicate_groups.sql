-- uses: readable_lines
SELECT order_item_id AS dropped_item_id, min(order_item_id) OVER twins AS kept_item_id,
    * EXCLUDE (order_item_id), count(*) OVER twins AS group_size
FROM (SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price, discount_amount FROM readable_lines)
WINDOW twins AS (PARTITION BY order_id, product_id, quantity, unit_price, discount_amount)
QUALIFY dropped_item_id <> kept_item_id
