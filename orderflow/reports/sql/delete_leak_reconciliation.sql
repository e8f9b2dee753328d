-- uses: trusted_lines, revenue_per_store
WITH faulty AS (
    SELECT store_id, ifnull(sum(net_revenue), 0) AS buggy_revenue,
        count(DISTINCT order_id) FILTER (latest_op = 'd') AS leaked_orders
    FROM trusted_lines
    GROUP BY ALL
)
SELECT faulty.store_id, buggy_revenue, ifnull(correct.net_revenue, 0) AS net_revenue,
    buggy_revenue - ifnull(correct.net_revenue, 0) AS leaked_revenue, leaked_orders
FROM faulty LEFT JOIN revenue_per_store AS correct ON faulty.store_id IS NOT DISTINCT FROM correct.store_id
