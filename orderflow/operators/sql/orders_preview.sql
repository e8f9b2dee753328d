-- uses: current_orders
SELECT row_number() OVER (ORDER BY order_id) AS position, * FROM current_orders QUALIFY position <= 10
