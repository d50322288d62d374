SELECT channel, count(*) AS row_count, count(DISTINCT '***MASKED***') AS customers
FROM raw_order_items
WHERE channel <> 'app'
GROUP BY channel
