SELECT * FROM raw_customers WHERE customer_id IN (SELECT customer_id FROM raw_order_items)
