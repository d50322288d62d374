-- uses: silver_order_items
SELECT category_name, sum(line_total) AS revenue, count(*) AS line_items, count(DISTINCT order_id) AS orders,
    sum(line_total)::DOUBLE / (SELECT nullif(sum(line_total), 0)::DOUBLE FROM silver_order_items) AS revenue_share
FROM silver_order_items
GROUP BY 1
