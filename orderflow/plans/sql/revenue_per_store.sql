-- uses: counted_lines
SELECT store_id, sum(net_revenue) AS net_revenue FROM counted_lines GROUP BY ALL
