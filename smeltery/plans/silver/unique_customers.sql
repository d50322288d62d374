SELECT * FROM raw_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY full_name NULLS LAST, email NULLS LAST, phone NULLS LAST, region NULLS LAST
) = 1
