-- uses: judged_lines, catalog_model
WITH delivered AS (
    SELECT DISTINCT ON (fields[1]) fields[1] AS product_id, fields[2] AS product_name, fields[3] AS category,
        try_cast(fields[4] AS DECIMAL(12, 2)) AS base_price, lower(fields[5]) = 'true' AS is_active
    FROM judged_lines
    WHERE feed = 'products' AND reason IS NULL
    ORDER BY received_at DESC, file_name DESC, line_no DESC
)
SELECT *, if(product_id IN (SELECT product_id FROM catalog_model), 'replaced', 'inserted') AS outcome FROM delivered
UNION ALL
SELECT *, 'kept' FROM catalog_model ANTI JOIN delivered USING (product_id)
