-- uses: silver_orders, current_lines
SELECT order_id,
    CASE WHEN amount IS NULL THEN 'no_header' WHEN line_count IS NULL THEN 'no_lines'
        WHEN abs(amount - total) * 100 > line_count THEN 'amount_differs' END AS finding,
    amount AS header_amount, total AS lines_amount, coalesce(line_count, 0) AS line_items
FROM silver_orders
FULL JOIN (SELECT order_id, sum(line_total) AS total, count(*) AS line_count FROM current_lines GROUP BY 1)
    USING (order_id)
WHERE finding IS NOT NULL
