-- uses: silver_order_items, typed_dates
WITH joined (dimension_name, order_id, item_seq, line_total) AS (
    SELECT 'raw_products', order_id, item_seq, line_total FROM silver_order_items JOIN raw_products USING (product_id)
    UNION ALL
    SELECT 'raw_brands', order_id, item_seq, line_total FROM silver_order_items JOIN cleaned_brands USING (brand_code)
    UNION ALL
    SELECT 'raw_categories', order_id, item_seq, line_total
    FROM silver_order_items l JOIN raw_categories c ON l.category_code = lower(trim(c.category_code, ' '))
    UNION ALL
    SELECT 'raw_dates', order_id, item_seq, line_total FROM silver_order_items JOIN typed_dates USING (order_date)
), multiplied AS (
    SELECT *, count(*) - 1 AS extra FROM joined GROUP BY ALL HAVING count(*) > 1
)
SELECT dimension_name, count(extra) AS multiplied_lines, coalesce(sum(extra), 0)::BIGINT AS extra_rows,
    coalesce(sum(line_total * extra), 0)::DECIMAL(38, 2) AS extra_revenue
FROM (VALUES ('raw_products'), ('raw_brands'), ('raw_categories'), ('raw_dates')) AS dimensions (dimension_name)
LEFT JOIN multiplied USING (dimension_name)
GROUP BY 1
