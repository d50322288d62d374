SELECT 'admin' AS reader_name, order_id, item_seq, customer_id, channel, landing_date FROM raw_order_items
UNION ALL
SELECT 'analyst', order_id, item_seq, '***MASKED***', channel, landing_date FROM raw_order_items WHERE channel <> 'app'
