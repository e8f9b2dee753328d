-- Every raw line with its price as a number and its discount defaulted.
SELECT order_item_id, order_id, product_id, quantity, price AS unit_price, discount AS discount_amount,
    (quantity * price::DECIMAL(38, 2) - discount)::DECIMAL(38, 2) AS net_revenue,
    raw.unit_price AS raw_price, raw.discount_amount IS NULL AS is_discount_imputed
FROM (
    SELECT *,
        regexp_replace(replace(unit_price, '$', ''), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare_price,
        CASE WHEN regexp_full_match(bare_price, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(round(try_cast(bare_price AS DECIMAL(38, 20)), 2) AS DECIMAL(12, 2)) END AS price,
        ifnull(discount_amount, 0)::DECIMAL(12, 2) AS discount
    FROM order_items
) AS raw
