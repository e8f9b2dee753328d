-- uses: current_orders
SELECT * FROM current_orders WHERE latest_op = 'd' OR current_status = 'deleted'
