-- uses: current_lines, silver_products, silver_brands, silver_categories
SELECT l.*, p.brand_code, p.category_code, b.brand_name, c.category_name
FROM current_lines l
LEFT JOIN silver_products p ON p.product_id = l.product_id
LEFT JOIN silver_brands b ON b.brand_code = p.brand_code
LEFT JOIN silver_categories c ON c.category_code = p.category_code
