-- uses: counted_lines
SELECT count(*) FILTER (NOT is_active) AS inactive_lines,
    ifnull(sum(net_revenue) FILTER (NOT is_active), 0) AS inactive_revenue,
    count(*) AS total_lines, ifnull(sum(net_revenue), 0) AS total_revenue
FROM counted_lines
