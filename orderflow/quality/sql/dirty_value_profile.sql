-- uses: readable_lines
WITH counts AS (
    SELECT count(*) AS all_rows,
        count(*) FILTER (contains(raw_price, '$')) AS currency_symbol,
        count(*) FILTER (is_discount_imputed) AS null_discount,
        count(*) FILTER (quantity = 0) AS zero_quantity,
        count(*) - count(quantity) AS null_quantity,
        count(*) FILTER (unit_price = 0) AS zero_price,
        count(*) FILTER (unit_price < 0) AS negative_price,
        count(*) - count(raw_price) AS null_price,
        count(raw_price) - count(unit_price) AS unreadable_price
    FROM readable_lines
)
SELECT issue, row_count, row_count / nullif(all_rows, 0) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (all_rows)) INTO NAME issue VALUE row_count)
