-- uses: current_orders, orders_as_of, events_since_mark
SELECT order_id, count(*) AS late_events, count(*) FILTER (event_seq < earlier.latest_event_seq) AS stale_events,
    earlier.latest_event_seq AS seq_before, later.latest_event_seq AS seq_after,
    earlier.current_status AS status_before, later.current_status AS status_after,
    earlier.create_month AS month_before, later.create_month AS month_after
FROM events_since_mark
JOIN orders_as_of AS earlier USING (order_id)
JOIN current_orders AS later USING (order_id)
GROUP BY ALL
