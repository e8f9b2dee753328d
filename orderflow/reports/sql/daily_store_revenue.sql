-- uses: counted_lines
WITH days AS (SELECT store_id, DATE '2024-05-01' + unnest(range(31))::INTEGER AS sales_date FROM stores)
SELECT *, sum(net_revenue) OVER (PARTITION BY store_id ORDER BY sales_date) AS month_to_date
FROM (
    SELECT days.store_id, sales_date, count(DISTINCT order_id) AS order_count,
        ifnull(sum(lines.net_revenue), 0) AS net_revenue
    FROM days LEFT JOIN counted_lines AS lines ON lines.store_id = days.store_id AND create_ts::DATE = sales_date
    GROUP BY ALL
)
