-- uses: silver_order_items, silver_dates
SELECT
    CASE WHEN grouping(brand_name) = 0 THEN 'brand' WHEN grouping(category_name) = 0 THEN 'category'
        WHEN grouping("quarter") = 0 THEN 'quarter' ELSE 'total' END AS level_name,
    "year", "quarter", category_name, brand_name, sum(line_total) AS revenue, count(*) AS line_items,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM silver_order_items LEFT JOIN silver_dates USING (order_date)
GROUP BY ROLLUP (("year", "quarter"), category_name, brand_name)
HAVING count(*) > 0
