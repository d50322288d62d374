SELECT lower(regexp_replace(brand_code, '[^A-Za-z0-9]', '', 'g')) AS brand_code,
    trim(brand_name, ' ') AS brand_name, lower(trim(category_code, ' ')) AS category_code
FROM raw_brands
