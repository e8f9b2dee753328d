-- uses: ranked_events, order_model, line_model
WITH months AS (
    SELECT DISTINCT date_trunc('month', created_at)::DATE AS create_month FROM ranked_events
), at_close AS (
    SELECT create_month, order_id, first(store_id ORDER BY recency) AS store_id,
        first(resulting_status ORDER BY recency) AS current_status
    FROM months JOIN ranked_events ON ingested_at <= create_month + INTERVAL 1 MONTH
    GROUP BY create_month, order_id
    HAVING date_trunc('month', min(created_at)) = create_month
), versions AS (
    SELECT *, false AS is_now FROM at_close
    UNION ALL
    SELECT create_month, order_id, store_id, current_status, true FROM order_model
)
SELECT create_month, store_id, ifnull(sum(net_revenue) FILTER (NOT is_now), 0) AS reported_revenue,
    ifnull(sum(net_revenue) FILTER (is_now), 0) AS current_revenue, current_revenue - reported_revenue AS adjustment
FROM versions JOIN line_model USING (order_id)
WHERE current_status = 'completed' AND create_month IS NOT NULL
GROUP BY create_month, store_id
