-- uses: clean_order_items
SELECT *, row_number() OVER (
    PARTITION BY order_id, item_seq
    ORDER BY landing_date DESC, line_total DESC, order_date DESC NULLS LAST, product_id DESC NULLS LAST,
        customer_id DESC NULLS LAST, channel DESC NULLS LAST, quantity DESC, unit_price DESC,
        discount_pct DESC, tax_amount DESC
) AS place
FROM clean_order_items
