-- uses: current_lines, silver_products, silver_brands
SELECT p.brand_code, b.brand_code AS repaired_code, b.brand_name, count(DISTINCT [p.product_id]) AS products,
    count(l.order_id) AS line_items, coalesce(sum(l.line_total), 0) AS revenue
FROM (SELECT * FROM silver_products ANTI JOIN silver_brands USING (brand_code)) p
JOIN silver_brands b ON b.brand_code = regexp_replace(p.brand_code, '[^a-z0-9]', '', 'g')
LEFT JOIN current_lines l ON l.product_id = p.product_id
GROUP BY 1, 2, 3
