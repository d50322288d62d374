-- What compaction must leave unchanged.
SELECT landing_date, count(*) AS row_count, count(DISTINCT order_id) AS orders, count(DISTINCT product_id) AS products
FROM raw_order_items
GROUP BY 1
