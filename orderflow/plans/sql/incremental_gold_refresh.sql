-- uses: current_orders, orders_as_of, line_model
SELECT create_month, current_status,
    count(*) FILTER (NOT is_after) AS lines_before, count(*) FILTER (is_after) AS lines_after,
    ifnull(sum(net_revenue) FILTER (NOT is_after), 0) AS revenue_before,
    ifnull(sum(net_revenue) FILTER (is_after), 0) AS revenue_after
FROM (SELECT *, false AS is_after FROM orders_as_of UNION ALL SELECT *, true FROM current_orders)
JOIN line_model USING (order_id)
GROUP BY ALL
