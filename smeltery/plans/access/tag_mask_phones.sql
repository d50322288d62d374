SELECT 'raw_customers' AS table_name, customer_id, full_name, email, '***' AS phone, region FROM raw_customers
UNION ALL
SELECT 'customer_updates', customer_id, full_name, email, '***', region FROM customer_updates
