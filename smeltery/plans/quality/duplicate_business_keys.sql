SELECT * FROM (
    SELECT 'raw_order_items', order_id || ':' || item_seq, count(*),
        count(DISTINCT (dt, product_id, customer_id, channel, quantity, unit_price, discount_pct, tax_amount))
    FROM raw_order_items GROUP BY 2
    UNION ALL SELECT 'raw_products', product_id, count(*), count(DISTINCT r) FROM raw_products r GROUP BY 2
    UNION ALL SELECT 'raw_customers', customer_id, count(*), count(DISTINCT r) FROM raw_customers r GROUP BY 2
    UNION ALL SELECT 'raw_dates', "date", count(*), count(DISTINCT r) FROM raw_dates r GROUP BY 2
    UNION ALL
    SELECT 'raw_brands', lower(regexp_replace(brand_code, '[^A-Za-z0-9]', '', 'g')), count(*), count(DISTINCT r)
    FROM raw_brands r GROUP BY 2
    UNION ALL
    SELECT 'raw_categories', lower(trim(category_code, ' ')), count(*), count(DISTINCT r)
    FROM raw_categories r GROUP BY 2
) AS held (table_name, business_key, copies, variants)
WHERE business_key IS NOT NULL AND copies > 1
