WITH inferred AS (
    SELECT landing_date, column_name,
        CASE WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(trim(cell, ' '), '[+-]?[0-9]{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(trim(cell, ' '), '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
            WHEN count(cell) = count(*) FILTER (
                TRY_CAST(regexp_extract(trim(cell, ' '), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) >= DATE '0001-01-01'
            ) THEN 'date'
            ELSE 'string' END AS inferred_type
    FROM raw_order_items
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (dt, quantity, unit_price, discount_pct, tax_amount))
    GROUP BY 1, 2
)
SELECT *, coalesce(inferred_type <> lag(inferred_type) OVER (PARTITION BY column_name ORDER BY landing_date), false)
    AS type_changed
FROM inferred
