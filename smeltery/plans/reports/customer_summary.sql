-- uses: purchases, unique_customers
WITH favourites AS (
    SELECT customer_id, category_name AS top_category FROM purchases
    WHERE category_name IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(line_total) DESC, category_name) = 1
), gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM purchases
)
SELECT customer_id, region, min(order_date) AS first_date, max(order_date) AS last_date,
    count(DISTINCT order_id) AS orders, sum(line_total) AS revenue, top_category,
    nullif(max(gap), 0)::INTEGER AS longest_gap_days
FROM gaps LEFT JOIN unique_customers USING (customer_id) LEFT JOIN favourites USING (customer_id)
GROUP BY ALL
