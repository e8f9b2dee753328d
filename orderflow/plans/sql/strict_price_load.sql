-- uses: readable_lines
SELECT raw_price, count(*) AS row_count, min(order_item_id) AS first_item_id
FROM readable_lines
WHERE raw_price IS NOT NULL AND unit_price IS NULL
GROUP BY ALL
