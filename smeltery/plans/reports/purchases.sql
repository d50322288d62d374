-- uses: silver_order_items
SELECT * FROM silver_order_items WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
