-- uses: delivered_lines
WITH layouts (feed, header, required, integer_at, decimal_at, flag_at) AS (
    VALUES
        ('order_events', 'order_id,store_id,customer_id,event_seq,event_ts,op,order_status', [1, 4, 6], 4, NULL, NULL),
        ('order_items', 'order_item_id,order_id,product_id,quantity,unit_price,discount_amount', [1, 2], 4, 6, NULL),
        ('products', 'product_id,product_name,category,base_price,is_active', [1], NULL, 4, 5)
)
SELECT lines.*,
    CASE
        WHEN found_header IS DISTINCT FROM string_split(header, ',') THEN 'header'
        WHEN len(fields) IS DISTINCT FROM len(found_header) THEN 'shape'
        WHEN list_count(list_select(fields, required)) < len(required) THEN 'missing'
        WHEN NOT regexp_full_match(fields[integer_at], '[+-]?\d+')
            OR (fields[integer_at] IS NOT NULL AND try_cast(fields[integer_at] AS BIGINT) IS NULL)
            OR NOT regexp_full_match(fields[decimal_at], '[+-]?0*\d{1,10}(\.\d\d?)?')
            OR lower(fields[flag_at]) NOT IN ('true', 'false') THEN 'type'
    END AS reason
FROM delivered_lines AS lines
JOIN layouts USING (feed)
LEFT JOIN (SELECT file_name, fields AS found_header FROM delivered_lines WHERE line_no = 1) USING (file_name)
WHERE line_no > 1
