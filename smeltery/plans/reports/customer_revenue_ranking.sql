-- uses: silver_orders
SELECT customer_id, sum(amount) AS revenue, rank() OVER (ORDER BY sum(amount) DESC) AS revenue_rank
FROM silver_orders
GROUP BY 1
