-- uses: judged_lines
SELECT fields[1] AS order_id, fields[2] AS store_id, fields[3] AS customer_id,
    try_cast(fields[4] AS BIGINT) AS event_seq, fields[5] AS event_ts, fields[6] AS op, fields[7] AS order_status,
    received_at AS ingested_at, file_name
FROM judged_lines
WHERE feed = 'order_events' AND reason IS NULL
