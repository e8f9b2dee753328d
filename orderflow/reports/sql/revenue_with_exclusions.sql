-- uses: counted_lines
WITH judged AS (
    SELECT store_id, net_revenue, is_orphan_product AS orphan, (quantity = 0 OR unit_price <= 0) IS TRUE AS bad_value,
        is_active IS FALSE AS inactive
    FROM counted_lines
), choices AS (
    SELECT store_id, net_revenue, unnest(['none', 'orphan', 'bad_value', 'inactive', 'all']) AS exclusion,
        unnest([false, orphan, bad_value, inactive, orphan OR bad_value OR inactive]) AS is_out
    FROM judged
)
SELECT store_id, exclusion, count(*) FILTER (NOT is_out) AS lines_kept, count(*) FILTER (is_out) AS lines_excluded,
    sum(net_revenue) FILTER (NOT is_out) AS net_revenue
FROM choices
GROUP BY ALL
