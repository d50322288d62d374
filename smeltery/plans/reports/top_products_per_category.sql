-- uses: silver_order_items
SELECT order_month, category_name,
    (row_number() OVER (PARTITION BY order_month, category_name ORDER BY revenue DESC, product_id))::INTEGER
        AS product_rank,
    product_id, revenue, units
FROM (
    SELECT date_trunc('month', order_date)::DATE AS order_month, category_name, product_id,
        sum(line_total) AS revenue, sum(quantity)::BIGINT AS units
    FROM silver_order_items
    WHERE order_date IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY product_rank <= 10
