-- uses: readable_events
WITH steps AS (
    SELECT order_id, event_seq, min(event_ts_parsed) AS event_time
    FROM readable_events
    WHERE event_ts_parsed IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(event_seq) OVER in_sequence AS prev_event_seq, lag(event_time) OVER in_sequence AS prev_event_time,
    date_diff('second', event_time, prev_event_time) AS seconds_back
FROM steps
WINDOW in_sequence AS (PARTITION BY order_id ORDER BY event_seq)
QUALIFY seconds_back > 0
