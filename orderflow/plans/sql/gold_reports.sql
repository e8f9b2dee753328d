-- uses: revenue_per_store, top_category_per_store
SELECT 'store_revenue' AS report, store_id, NULL AS category, net_revenue FROM revenue_per_store
UNION ALL
SELECT 'top_category', * FROM top_category_per_store
