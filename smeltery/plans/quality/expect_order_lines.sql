-- uses: clean_order_items
SELECT order_id, item_seq, landing_date, line_total,
    concat_ws(',',
        CASE WHEN customer_id IS NULL THEN 'has_customer' END,
        CASE WHEN order_date IS NULL THEN 'has_date' END,
        CASE WHEN channel NOT IN ('app', 'web') THEN 'known_channel' END) AS warnings
FROM clean_order_items
WHERE quantity > 0 AND discount_pct BETWEEN 0 AND 1
