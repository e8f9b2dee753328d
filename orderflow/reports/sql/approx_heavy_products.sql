-- The sketch only proposes candidates, so the result is exact.
SELECT product_id, count(*) AS line_estimate, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM order_items
WHERE product_id IS NOT NULL
GROUP BY product_id
QUALIFY 200 * line_estimate >= total_lines
