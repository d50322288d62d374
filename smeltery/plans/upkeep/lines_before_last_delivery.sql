-- uses: ranked_order_items
SELECT * EXCLUDE (place) FROM ranked_order_items
WHERE landing_date < (SELECT max(landing_date) FROM raw_order_items)
QUALIFY place = min(place) OVER (PARTITION BY order_id, item_seq)
