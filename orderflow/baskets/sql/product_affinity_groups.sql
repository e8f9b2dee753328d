-- uses: basket_members
-- Brute force: all pairs of every basket, then everything that each product can reach.
WITH RECURSIVE sold AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS basket_count FROM basket_members
), links AS (
    SELECT one.product_id, other.product_id AS neighbour
    FROM sold AS one JOIN sold AS other USING (order_id)
    GROUP BY one.product_id, other.product_id
    HAVING count(*) >= 3 AND 10 * count(*) >= max(greatest(one.basket_count, other.basket_count))
), reach (origin, product_id) AS (
    SELECT DISTINCT product_id, product_id FROM sold
    UNION
    SELECT origin, neighbour FROM reach JOIN links USING (product_id) WHERE origin < neighbour
)
SELECT product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, basket_count
FROM (SELECT product_id, min(origin) AS group_id FROM reach GROUP BY ALL)
JOIN (SELECT DISTINCT product_id, basket_count FROM sold) USING (product_id)
