-- uses: cleaned_brands
SELECT * FROM cleaned_brands
QUALIFY row_number() OVER (PARTITION BY brand_code ORDER BY brand_name NULLS LAST, category_code NULLS LAST) = 1
