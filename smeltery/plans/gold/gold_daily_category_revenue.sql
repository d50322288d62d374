-- uses: silver_order_items, silver_dates
SELECT order_date, day_name, "quarter", "year", category_name, brand_name,
    sum(line_total) AS revenue, count(*) AS line_items, count(DISTINCT order_id) AS orders
FROM silver_order_items LEFT JOIN silver_dates USING (order_date)
GROUP BY ALL
