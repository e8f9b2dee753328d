-- uses: counted_lines
SELECT store_id, product_id, category, sum(quantity)::BIGINT AS units, sum(net_revenue) AS product_revenue,
    rank() OVER (PARTITION BY store_id ORDER BY sum(net_revenue) DESC) AS revenue_rank
FROM counted_lines
WHERE product_id IS NOT NULL AND net_revenue IS NOT NULL
GROUP BY store_id, product_id, category
QUALIFY revenue_rank <= 5
