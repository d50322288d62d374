-- uses: silver_orders
SELECT customer_id, sum(amount) AS revenue FROM silver_orders WHERE status = 'completed' GROUP BY 1
