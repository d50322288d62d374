-- uses: ranked_order_items
SELECT * EXCLUDE (place) FROM ranked_order_items WHERE place = 1
