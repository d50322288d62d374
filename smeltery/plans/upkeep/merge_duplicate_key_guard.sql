-- uses: lines_before_last_delivery
SELECT order_id, item_seq, count(*) AS source_rows, count(t.landing_date) > 0 AS in_target
FROM clean_order_items s LEFT JOIN lines_before_last_delivery t USING (order_id, item_seq)
WHERE s.landing_date = (SELECT max(landing_date) FROM raw_order_items)
GROUP BY 1, 2
HAVING count(*) > 1
