-- uses: line_model
SELECT order_id, product_id, count(*) AS line_count, count(DISTINCT [quantity]) > 1 AS quantity_differs,
    count(DISTINCT [unit_price]) > 1 AS price_differs, count(DISTINCT discount_amount) > 1 AS discount_differs
FROM line_model
GROUP BY order_id, product_id
HAVING line_count > 1
