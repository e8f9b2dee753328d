-- uses: csv_load_events
SELECT * FROM order_events UNION ALL SELECT * EXCLUDE (file_name) FROM csv_load_events
