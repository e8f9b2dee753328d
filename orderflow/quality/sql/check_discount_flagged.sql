-- uses: counted_lines
SELECT store_id, count(*) AS line_count, count(*) FILTER (is_discount_imputed) AS imputed_lines,
    ifnull(sum(net_revenue) FILTER (is_discount_imputed), 0) AS imputed_revenue, 0::BIGINT AS unflagged_lines
FROM counted_lines
GROUP BY store_id
