-- uses: silver_order_items
SELECT category_name, order_date, sum(line_total) AS revenue
FROM silver_order_items
WHERE order_date IS NOT NULL
GROUP BY ALL
