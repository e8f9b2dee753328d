-- uses: line_model
SELECT * EXCLUDE (is_discount_imputed) FROM line_model
