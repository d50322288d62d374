SELECT column_name, regexp_replace(regexp_replace(cell, '[A-Za-z]+', 'a', 'g'), '[0-9]+', '9', 'g') AS shape,
    count(*) AS row_count, min(cell) AS example
FROM (
    SELECT column_name, cell FROM raw_order_items
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (dt, quantity, unit_price, discount_pct, tax_amount))
    UNION ALL
    SELECT column_name, cell FROM raw_products
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (weight_grams, length_cm, width_cm, height_cm, rating_count))
)
GROUP BY 1, 2
