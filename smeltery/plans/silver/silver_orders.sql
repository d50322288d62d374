SELECT * FROM raw_orders
QUALIFY amount > 0 AND row_number() OVER (
    PARTITION BY order_id
    ORDER BY extract_date DESC, amount DESC NULLS LAST, order_time DESC NULLS LAST, status DESC NULLS LAST,
        customer_id DESC NULLS LAST
) = 1
