SELECT order_id, lag(event_seq, 1, 0) OVER (PARTITION BY order_id ORDER BY event_seq) + 1 AS gap_start,
    event_seq - 1 AS gap_end
FROM (SELECT DISTINCT order_id, event_seq FROM order_events WHERE event_seq >= 1)
QUALIFY gap_start <= gap_end
