SELECT * FROM (
    SELECT product_id, lower(trim(brand_code, ' ')) AS brand_code, lower(trim(category_code, ' ')) AS category_code,
        TRY_CAST(regexp_replace(weight_grams, '[^0-9.]', '', 'g') AS DOUBLE) AS weight_grams,
        TRY_CAST(regexp_extract(replace(COLUMNS('_cm$'), ',', '.'),
            '^[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*$') AS DOUBLE),
        TRY_CAST(regexp_extract(rating_count, '^[[:space:]]*[+-]?[0-9]+[[:space:]]*$') AS INTEGER) AS rating_count,
        title
    FROM raw_products
) AS typed (product_id, brand_code, category_code, weight_grams, length_cm, width_cm, height_cm, rating_count, title)
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY brand_code NULLS LAST, category_code NULLS LAST, weight_grams NULLS LAST, length_cm NULLS LAST,
        width_cm NULLS LAST, height_cm NULLS LAST, rating_count NULLS LAST, title NULLS LAST
) = 1
