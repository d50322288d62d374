-- uses: silver_products, silver_brands, silver_categories
SELECT b.category_code AS alias_code, p.category_code, count(*) AS products,
    count(*) / sum(count(*)) OVER (PARTITION BY b.category_code) AS agreement
FROM (SELECT * FROM silver_brands ANTI JOIN silver_categories USING (category_code)) b
JOIN (SELECT * FROM silver_products SEMI JOIN silver_categories USING (category_code)) p USING (brand_code)
WHERE b.category_code IS NOT NULL
GROUP BY b.category_code, p.category_code
QUALIFY row_number() OVER (PARTITION BY b.category_code ORDER BY count(*) DESC, p.category_code) = 1
