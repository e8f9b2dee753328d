-- uses: trusted_lines
SELECT store_id, sum(net_revenue) AS buggy_revenue FROM trusted_lines GROUP BY ALL
