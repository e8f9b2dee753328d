-- uses: counted_lines
SELECT grouping(store_id) = 1 AS is_total, store_id, sum(net_revenue) AS net_revenue
FROM counted_lines
GROUP BY ROLLUP (store_id)
