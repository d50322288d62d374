-- uses: silver_orders
SELECT CAST(order_time AS DATE) AS order_date, sum(amount) AS revenue FROM silver_orders GROUP BY 1
