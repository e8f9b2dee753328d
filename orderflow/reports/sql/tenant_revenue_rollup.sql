-- uses: fct_order_revenue
SELECT create_month,
    CASE grouping(tenant_id, state, store_id)
        WHEN 0 THEN 'store' WHEN 1 THEN 'state' WHEN 3 THEN 'tenant' ELSE 'total'
    END AS level,
    tenant_id, state, store_id, count(DISTINCT order_id) AS order_count, sum(net_revenue) AS net_revenue
FROM fct_order_revenue
WHERE current_status = 'completed' AND create_month IS NOT NULL
GROUP BY create_month, ROLLUP (tenant_id, state, store_id)
