-- Every event with its normalized status and its time in either layout.
SELECT *, coalesce(standard_ts, fallback_ts) AS event_ts_parsed
FROM (
    SELECT *,
        regexp_replace(lower(order_status), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS status_norm,
        CASE WHEN regexp_full_match(bare_ts, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?') AND bare_ts NOT LIKE '0000%'
            THEN try_strptime(bare_ts, '%Y-%m-%d %H:%M:%S') END AS standard_ts,
        CASE WHEN regexp_full_match(bare_ts, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?') AND bare_ts NOT LIKE '%/0000 %'
            THEN try_strptime(bare_ts, '%m/%d/%Y %H:%M') END AS fallback_ts
    FROM (SELECT *, regexp_replace(event_ts, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare_ts FROM order_events)
)
