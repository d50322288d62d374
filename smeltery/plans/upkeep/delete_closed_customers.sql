-- uses: current_lines
SELECT order_date, count(*) AS lines_before, count(*) FILTER (closed) AS lines_deleted,
    count(*) FILTER (closed IS NOT TRUE) AS lines_after,
    coalesce(sum(line_total) FILTER (closed IS NOT TRUE), 0) AS revenue_after
FROM current_lines
LEFT JOIN (SELECT customer_id, arg_max(operation, change_seq) = 'DELETE' AS closed FROM customer_updates GROUP BY 1)
    USING (customer_id)
GROUP BY 1
