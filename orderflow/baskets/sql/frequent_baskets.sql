-- uses: basket_members
-- Brute force: every frequent set is extended by every later product of each of its baskets.
WITH RECURSIVE baskets AS (
    SELECT count(DISTINCT order_id) AS total FROM basket_members
), occurrences (order_id, product_ids) AS (
    SELECT order_id, [product_id] FROM basket_members
    UNION ALL
    SELECT order_id, grown
    FROM (
        SELECT order_id, list_append(product_ids, product_id) AS grown
        FROM occurrences JOIN basket_members USING (order_id)
        WHERE len(product_ids) < 4 AND product_id > product_ids[-1]
    )
    QUALIFY count(*) OVER (PARTITION BY grown) >= (SELECT greatest(5, (total + 9999) // 10000) FROM baskets)
)
SELECT product_ids, len(product_ids) AS set_size, count(*) AS basket_count,
    count(*) / (SELECT total FROM baskets) AS support
FROM occurrences
WHERE len(product_ids) > 1
GROUP BY product_ids
