-- uses: ranked_events
WITH steps AS (
    SELECT DISTINCT ON (order_id, event_seq)
        order_id, event_seq AS from_seq, resulting_status AS status, event_ts_parsed AS valid_from
    FROM ranked_events
    ORDER BY recency
), starts AS (
    SELECT * FROM steps
    WINDOW in_sequence AS (PARTITION BY order_id ORDER BY from_seq)
    QUALIFY row_number() OVER in_sequence = 1 OR status IS DISTINCT FROM lag(status) OVER in_sequence
)
SELECT order_id, from_seq, status, lead(from_seq) OVER in_sequence AS next_seq,
    valid_from, lead(valid_from) OVER in_sequence AS valid_to, next_seq IS NULL AS is_current
FROM starts
WINDOW in_sequence AS (PARTITION BY order_id ORDER BY from_seq)
