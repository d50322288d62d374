SELECT *, dense_rank() OVER (ORDER BY snapshot_date) AS snapshot_no,
    [brand_code, category_code, weight_grams, rating_count] AS attributes
FROM product_snapshots
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY snapshot_date, product_id
    ORDER BY brand_code NULLS LAST, category_code NULLS LAST, weight_grams NULLS LAST, rating_count NULLS LAST
) = 1
