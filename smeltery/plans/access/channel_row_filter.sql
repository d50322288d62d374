SELECT * FROM raw_order_items WHERE channel <> 'app'
