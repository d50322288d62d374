-- uses: gold_daily_category_revenue, lines_before_last_delivery
WITH won AS (
    SELECT * FROM current_lines WHERE landing_date = (SELECT max(landing_date) FROM raw_order_items)
), affected AS (
    SELECT order_date FROM won
    UNION
    SELECT order_date FROM lines_before_last_delivery SEMI JOIN won USING (order_id, item_seq)
)
SELECT g.*, EXISTS (SELECT 1 FROM affected a WHERE a.order_date IS NOT DISTINCT FROM g.order_date) AS refreshed
FROM gold_daily_category_revenue g
