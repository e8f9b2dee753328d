-- uses: ranked_events
WITH runs AS (
    SELECT date_trunc('month', ingested_at)::DATE AS run_month, count(*) AS events_read,
        count(DISTINCT order_id) AS orders_touched, max(ingested_at) AS mark
    FROM order_events
    GROUP BY ALL
), states AS (
    SELECT run_month, order_id, first(resulting_status ORDER BY recency) AS status, min(ingested_at) AS first_seen
    FROM runs JOIN ranked_events ON ingested_at <= mark
    GROUP BY ALL
)
SELECT run_month, events_read, orders_touched, count(*) FILTER (first_seen >= run_month) AS orders_inserted,
    count(*) AS state_rows, count(*) FILTER (status = 'completed') AS completed_orders,
    count(*) FILTER (status = 'deleted') AS deleted_orders, mark
FROM runs JOIN states USING (run_month)
GROUP BY run_month, events_read, orders_touched, mark
