SELECT DISTINCT ON (product_id) *
FROM products
ORDER BY product_id, category NULLS LAST, is_active DESC NULLS LAST, product_name NULLS LAST, base_price NULLS LAST
