-- uses: current_lines
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS product_orders
    FROM (SELECT DISTINCT order_id, product_id FROM current_lines WHERE product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
    a.product_orders AS orders_a, b.product_orders AS orders_b,
    count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (a.product_orders * b.product_orders) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 3
