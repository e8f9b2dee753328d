-- uses: order_model
SELECT 'current' AS model, count(*) AS deleted_orders, 0 AS violations, 0 AS counted_as_completed, true AS passed
FROM order_model
WHERE latest_op = 'd'
UNION ALL
SELECT 'trusting', count(*), count(*) FILTER (latest_status IS DISTINCT FROM 'deleted') AS violations,
    count(*) FILTER (latest_status = 'completed'), violations = 0
FROM order_model
WHERE latest_op = 'd'
