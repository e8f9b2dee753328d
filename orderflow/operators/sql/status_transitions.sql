-- uses: order_status_history
SELECT from_status, to_status, count(*) AS transition_count,
    count(*) FILTER (elapsed >= 0) AS timed_count, avg(elapsed) FILTER (elapsed >= 0) AS mean_seconds
FROM (
    SELECT earlier.status AS from_status, later.status AS to_status,
        date_diff('second', earlier.valid_from, later.valid_from) AS elapsed
    FROM order_status_history AS earlier
    JOIN order_status_history AS later ON later.order_id = earlier.order_id AND later.from_seq = earlier.next_seq
)
GROUP BY ALL
