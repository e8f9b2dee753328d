-- uses: ranked_events, order_model, line_model
WITH naive AS (
    SELECT order_id, min(standard_ts) FILTER (op = 'c') AS standard_create_ts,
        first(resulting_status ORDER BY event_ts_parsed DESC NULLS LAST, recency) AS status_by_clock,
        first(
            if(op = 'd', 'deleted', order_status)
            ORDER BY event_seq DESC, op = 'd' DESC, event_ts_parsed DESC NULLS LAST, status_norm DESC NULLS LAST,
                op DESC, store_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST
        ) AS raw_status
    FROM ranked_events
    GROUP BY order_id
), rules AS (
    SELECT unnest([
        'none', 'normalize_status', 'order_by_sequence', 'override_deletes', 'read_fallback_layout',
        'use_create_month', 'strip_currency', 'default_discount', 'keep_unknown_products', 'drop_duplicates'
    ]) AS omitted_rule
), counted AS (
    SELECT omitted_rule, order_id,
        CASE
            WHEN omitted_rule = 'drop_duplicates' THEN net_revenue
            WHEN row_number() OVER (
                PARTITION BY omitted_rule, order_id, product_id, quantity, unit_price, discount_amount
                ORDER BY order_item_id
            ) > 1 THEN NULL
            WHEN omitted_rule = 'strip_currency' AND contains(raw_price, '$') THEN NULL
            WHEN omitted_rule = 'default_discount' AND is_discount_imputed THEN NULL
            WHEN omitted_rule = 'keep_unknown_products' AND is_listed IS NULL THEN NULL
            ELSE net_revenue
        END AS amount
    FROM rules, order_model
    JOIN naive USING (order_id)
    JOIN readable_lines USING (order_id)
    LEFT JOIN (SELECT product_id, true AS is_listed FROM catalog_model) USING (product_id)
    WHERE 'completed' = CASE omitted_rule
            WHEN 'normalize_status' THEN raw_status
            WHEN 'order_by_sequence' THEN status_by_clock
            WHEN 'override_deletes' THEN latest_status
            ELSE current_status
        END
        AND DATE '2024-05-01' = date_trunc('month', CASE omitted_rule
            WHEN 'read_fallback_layout' THEN standard_create_ts
            WHEN 'use_create_month' THEN latest_event_ts
            ELSE create_ts
        END)
), totals AS (
    SELECT omitted_rule, count(DISTINCT order_id) AS order_count, ifnull(sum(amount), 0) AS net_revenue
    FROM rules LEFT JOIN counted USING (omitted_rule)
    GROUP BY ALL
)
SELECT *, net_revenue - (SELECT net_revenue FROM totals WHERE omitted_rule = 'none') AS error FROM totals
