-- uses: store_category_revenue
SELECT * EXCLUDE (revenue_rank) FROM store_category_revenue WHERE revenue_rank = 1
