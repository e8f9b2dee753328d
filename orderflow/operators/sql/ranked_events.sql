-- uses: readable_events
-- The event with recency 1 decides the state of its order.
SELECT *,
    if(op = 'd', 'deleted', status_norm) AS resulting_status,
    if(op = 'c', event_ts_parsed, NULL) AS created_at,
    row_number() OVER (
        PARTITION BY order_id
        ORDER BY event_seq DESC, op = 'd' DESC, event_ts_parsed DESC NULLS LAST, status_norm DESC NULLS LAST,
            op DESC, store_id DESC NULLS LAST, customer_id DESC NULLS LAST
    ) AS recency
FROM readable_events
