-- uses: clean_order_items
SELECT row_number() OVER (ORDER BY order_id, order_item_id) AS position, * FROM clean_order_items QUALIFY position <= 10
