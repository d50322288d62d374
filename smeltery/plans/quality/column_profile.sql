-- Each table gets one more row that is not counted, so that an empty table is still listed.
WITH cells AS (
    SELECT 'raw_order_items' AS table_name, column_name, cell, counted
    FROM (SELECT *, 1 AS counted FROM raw_order_items UNION ALL BY NAME SELECT NULL AS counted)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (dt, product_id, customer_id, channel, quantity, unit_price, discount_pct, tax_amount))
    UNION ALL
    SELECT 'raw_products', column_name, cell, counted
    FROM (SELECT *, 1 AS counted FROM raw_products UNION ALL BY NAME SELECT NULL AS counted)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (counted)))
    UNION ALL
    SELECT 'raw_customers', column_name, cell, counted
    FROM (SELECT *, 1 AS counted FROM raw_customers UNION ALL BY NAME SELECT NULL AS counted)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (counted)))
)
SELECT table_name, column_name, count(counted) AS row_count, count(counted) - count(cell) AS null_rows,
    count(*) FILTER (starts_with(cell, ' ') OR ends_with(cell, ' ')) AS padded_rows,
    count(DISTINCT cell) AS distinct_values,
    count(DISTINCT translate(trim(cell, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
        AS distinct_folded,
    max(length(cell))::INTEGER AS max_length
FROM cells
GROUP BY 1, 2
