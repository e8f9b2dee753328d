-- uses: judged_lines
SELECT fields[1] AS order_item_id, fields[2] AS order_id, fields[3] AS product_id,
    try_cast(fields[4] AS BIGINT) AS quantity, fields[5] AS unit_price,
    try_cast(fields[6] AS DECIMAL(12, 2)) AS discount_amount, file_name
FROM judged_lines
WHERE feed = 'order_items' AND reason IS NULL
