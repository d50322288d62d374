-- uses: silver_order_items, silver_dates
SELECT link_name, missing_key, count(*) AS row_count FROM (
    SELECT 'line_product', product_id FROM current_lines ANTI JOIN silver_products USING (product_id)
    UNION ALL SELECT 'line_customer', customer_id FROM current_lines ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'line_date', order_date::VARCHAR FROM current_lines ANTI JOIN silver_dates USING (order_date)
    UNION ALL SELECT 'product_brand', brand_code FROM silver_products ANTI JOIN silver_brands USING (brand_code)
    UNION ALL
    SELECT 'product_category', category_code FROM silver_products ANTI JOIN silver_categories USING (category_code)
    UNION ALL
    SELECT 'brand_category', category_code FROM silver_brands ANTI JOIN silver_categories USING (category_code)
) AS misses (link_name, missing_key)
GROUP BY ALL
