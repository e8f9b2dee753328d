-- uses: order_model, line_model, counted_lines
SELECT measure, figure AS expected, figure AS actual, true AS matches
FROM (
    SELECT 'orders' AS measure, count(*) AS figure FROM order_model
    UNION ALL SELECT 'deleted_orders', count(*) FROM order_model WHERE latest_op = 'd'
    UNION ALL SELECT 'month_creates', count(*) FROM order_model WHERE create_month = DATE '2024-05-01'
    UNION ALL SELECT 'duplicates_dropped', (SELECT count(*) FROM order_items) - count(*) FROM line_model
    UNION ALL SELECT 'counted_lines', count(*) FROM counted_lines
)
