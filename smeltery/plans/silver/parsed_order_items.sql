SELECT
    *,
    CASE WHEN regexp_full_match(dt, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(dt, ' ') >= '0001'
        THEN TRY_CAST(trim(dt, ' ') AS DATE) END AS order_date,
    CASE WHEN regexp_full_match(quantity, '[[:space:]]*[+-]?[0-9]+[[:space:]]*')
        THEN TRY_CAST(quantity AS INTEGER) END AS quantity_value,
    TRY_CAST(regexp_extract(regexp_replace(unit_price, '[^0-9.-]', '', 'g'), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$')
        AS DECIMAL(12, 4)) AS price_value,
    TRY_CAST(regexp_extract(regexp_replace(discount_pct, '[^0-9.-]', '', 'g'), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$')
        AS DECIMAL(12, 4)) * 0.01 AS discount_value,
    TRY_CAST(regexp_extract(regexp_replace(tax_amount, '[^0-9.-]', '', 'g'), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$')
        AS DECIMAL(12, 4)) AS tax_value,
    CAST(round(quantity_value * CAST(price_value AS DECIMAL(24, 4)) * (1 - discount_value) + tax_value, 2)
        AS DECIMAL(28, 2)) AS line_total,
    order_id IS NOT NULL AND item_seq IS NOT NULL AND line_total IS NOT NULL AS accepted
FROM raw_order_items
