-- uses: silver_order_items, silver_dates
SELECT * FROM (VALUES
    ('silver_brands', (SELECT count(*) FROM raw_brands), (SELECT count(*) FROM silver_brands), 0),
    ('silver_categories', (SELECT count(*) FROM raw_categories), (SELECT count(*) FROM silver_categories), 0),
    ('silver_products', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM silver_products), 0),
    ('silver_customers', (SELECT count(*) FROM raw_customers), (SELECT count(*) FROM raw_customers), 0),
    ('silver_dates', (SELECT count(*) FROM raw_dates), (SELECT count(*) FROM silver_dates),
        (SELECT count(*) FROM typed_dates WHERE week_of_year < 1 OR week_of_year > 53)),
    ('silver_order_items', (SELECT count(*) FROM raw_order_items), (SELECT count(*) FROM silver_order_items),
        (SELECT count(*) FROM parsed_order_items WHERE NOT accepted))
) AS counts (table_name, rows_read, rows_stored, rows_warned)
