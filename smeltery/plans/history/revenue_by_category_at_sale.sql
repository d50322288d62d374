-- uses: current_lines, scd2_from_snapshots, silver_categories, silver_products
WITH listings AS (
    SELECT product_id, category_code, start_at, end_at FROM scd2_from_snapshots
    UNION ALL
    SELECT product_id, category_code, DATE '-infinity', (SELECT min(start_at) FROM scd2_from_snapshots) FROM silver_products
)
SELECT date_trunc('month', order_date)::DATE AS order_month, h.product_id IS NOT NULL AS listed, category_name,
    sum(line_total) AS revenue, count(*) AS line_items
FROM current_lines l
LEFT JOIN listings h
    ON h.product_id = l.product_id AND order_date >= start_at AND order_date < coalesce(end_at, DATE 'infinity')
LEFT JOIN silver_categories c ON c.category_code = lower(trim(h.category_code, ' '))
WHERE order_date IS NOT NULL
GROUP BY ALL
