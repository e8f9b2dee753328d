-- uses: order_model
SELECT *, order_count - completed - pending - refunded - voided - deleted AS other_status,
    refunded / nullif(completed + refunded, 0) AS refund_rate
FROM (
    SELECT store_id, create_month, count(*) AS order_count,
        count(*) FILTER (current_status = 'completed') AS completed,
        count(*) FILTER (current_status = 'pending') AS pending,
        count(*) FILTER (current_status = 'refunded') AS refunded,
        count(*) FILTER (current_status = 'voided') AS voided,
        count(*) FILTER (current_status = 'deleted') AS deleted
    FROM order_model
    GROUP BY ALL
)
