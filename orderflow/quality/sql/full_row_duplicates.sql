SELECT *, count(*) AS copies FROM order_items GROUP BY ALL HAVING copies > 1
