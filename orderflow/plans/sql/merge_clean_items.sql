-- uses: clean_order_items
-- with: order_items = all_delivered_items
SELECT * FROM clean_order_items
