-- uses: line_model, order_model
-- The lines that a model counts if it believes the status on delete events.
SELECT * FROM line_model JOIN order_model USING (order_id)
WHERE create_month = DATE '2024-05-01' AND latest_status = 'completed'
