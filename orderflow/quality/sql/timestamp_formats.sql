-- uses: readable_events
WITH classified AS (
    SELECT op,
        CASE
            WHEN event_ts IS NULL THEN 'missing'
            WHEN standard_ts IS NOT NULL THEN 'standard'
            WHEN fallback_ts IS NOT NULL THEN 'fallback'
            ELSE 'unreadable'
        END AS layout
    FROM readable_events
)
SELECT layout, count(op) AS event_count, count(*) FILTER (op = 'c') AS create_count
FROM (SELECT unnest(['standard', 'fallback', 'missing', 'unreadable']) AS layout) LEFT JOIN classified USING (layout)
GROUP BY ALL
