-- uses: ranked_order_items
WITH days AS (
    SELECT DISTINCT landing_date AS known_on FROM raw_order_items
), lines_by_day AS (
    SELECT known_on, arg_min_null(order_date, place) AS order_date, arg_min(line_total, place) AS line_total
    FROM ranked_order_items JOIN days ON landing_date <= known_on
    GROUP BY known_on, order_id, item_seq
    UNION ALL
    SELECT DISTINCT known_on, order_date, 0 FROM ranked_order_items JOIN days ON landing_date <= known_on
)
SELECT order_date, known_on, sum(line_total) AS revenue,
    sum(line_total) - lag(sum(line_total), 1, 0) OVER (PARTITION BY order_date ORDER BY known_on) AS revenue_change
FROM lines_by_day
GROUP BY order_date, known_on
QUALIFY revenue_change <> 0
