-- uses: counted_lines
SELECT order_id, store_id, row_number() OVER (PARTITION BY store_id ORDER BY sha256(order_id)) AS draw_no,
    count(*) OVER (PARTITION BY store_id) AS store_orders, count(*) AS line_count, sum(net_revenue) AS net_revenue
FROM counted_lines
GROUP BY order_id, store_id
QUALIFY draw_no <= 20
