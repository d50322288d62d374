-- uses: parsed_order_items
SELECT order_id, item_seq, order_date, product_id, customer_id, channel, quantity_value AS quantity,
    price_value AS unit_price, CAST(discount_value AS DECIMAL(12, 6)) AS discount_pct,
    tax_value AS tax_amount, line_total, landing_date
FROM parsed_order_items
WHERE accepted
