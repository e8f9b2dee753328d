-- uses: order_model
SELECT * EXCLUDE (latest_status) FROM order_model
