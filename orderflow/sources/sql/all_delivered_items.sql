-- uses: csv_load_items
SELECT * FROM order_items UNION ALL SELECT * EXCLUDE (file_name) FROM csv_load_items
