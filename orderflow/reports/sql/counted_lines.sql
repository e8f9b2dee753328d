-- uses: fct_order_revenue
SELECT * FROM fct_order_revenue WHERE create_month = DATE '2024-05-01' AND current_status = 'completed'
