-- uses: order_model, line_model
SELECT order_id, store_id, current_status, create_month, count(order_item_id) AS line_count,
    count(*) FILTER (is_orphan_product OR quantity = 0 OR unit_price <= 0) AS flagged_lines,
    count(order_item_id) - count(net_revenue) AS unpriced_lines,
    ifnull(sum(net_revenue + discount_amount), 0) AS gross_amount,
    ifnull(sum(discount_amount) FILTER (net_revenue IS NOT NULL), 0) AS discount_total,
    ifnull(sum(net_revenue), 0) AS net_revenue
FROM order_model LEFT JOIN line_model USING (order_id)
GROUP BY ALL
