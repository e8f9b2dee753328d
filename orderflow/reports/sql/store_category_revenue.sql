-- uses: counted_lines
SELECT store_id, category, sum(net_revenue) AS category_revenue,
    rank() OVER (PARTITION BY store_id ORDER BY sum(net_revenue) DESC NULLS LAST) AS revenue_rank
FROM counted_lines
GROUP BY store_id, category
