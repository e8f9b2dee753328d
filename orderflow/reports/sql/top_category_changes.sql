-- uses: trusted_lines, top_category_per_store
WITH winners AS (
    SELECT store_id, category, false AS is_after
    FROM trusted_lines
    GROUP BY store_id, category
    QUALIFY rank() OVER (PARTITION BY store_id ORDER BY sum(net_revenue) DESC NULLS LAST) = 1
    UNION ALL
    SELECT store_id, category, true FROM top_category_per_store
)
SELECT store_id,
    ifnull(list(category ORDER BY category) FILTER (NOT is_after), []) AS winners_before,
    ifnull(list(category ORDER BY category) FILTER (is_after), []) AS winners_after
FROM winners
GROUP BY store_id
HAVING winners_before <> winners_after
