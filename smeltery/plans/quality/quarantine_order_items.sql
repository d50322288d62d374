-- uses: parsed_order_items
SELECT order_id, item_seq, dt, product_id, customer_id, channel, quantity, unit_price, discount_pct, tax_amount,
    landing_date,
    concat_ws(',',
        CASE WHEN order_id IS NULL THEN 'order_id' END,
        CASE WHEN item_seq IS NULL THEN 'item_seq' END,
        CASE WHEN quantity_value IS NULL THEN 'quantity' END,
        CASE WHEN price_value IS NULL THEN 'unit_price' END,
        CASE WHEN discount_value IS NULL THEN 'discount_pct' END,
        CASE WHEN tax_value IS NULL THEN 'tax_amount' END) AS reasons
FROM parsed_order_items
WHERE NOT accepted
