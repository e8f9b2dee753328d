-- uses: current_orders, orders_as_of
SELECT *,
    CASE
        WHEN order_id NOT IN (SELECT order_id FROM orders_as_of) THEN 'inserted'
        WHEN order_id IN (SELECT order_id FROM (FROM current_orders EXCEPT FROM orders_as_of)) THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM current_orders
