-- uses: line_model
SELECT order_item_id, order_id, product_id, unit_price, median_price
FROM line_model
JOIN (
    SELECT product_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM line_model
    WHERE unit_price > 0
    GROUP BY product_id
    HAVING count(*) >= 5
) USING (product_id)
WHERE unit_price > 0 AND (unit_price > 3 * median_price OR median_price > 3 * unit_price)
