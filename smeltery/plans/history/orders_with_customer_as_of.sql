-- uses: silver_orders, unique_customers
SELECT o.order_id, o.customer_id, o.order_time, o.amount,
    CASE WHEN u.operation = 'DELETE' THEN 'deleted' WHEN u.operation IS NOT NULL THEN 'log'
        WHEN c.customer_id IS NOT NULL AND o.order_time IS NOT NULL THEN 'export' ELSE 'unknown' END AS found_in,
    CASE found_in WHEN 'log' THEN u.email WHEN 'export' THEN c.email END AS email,
    CASE found_in WHEN 'log' THEN u.region WHEN 'export' THEN c.region END AS region,
    CASE found_in WHEN 'log' THEN u.loyalty_tier END AS loyalty_tier
FROM silver_orders o
LEFT JOIN customer_updates u ON u.customer_id = o.customer_id AND u.changed_at <= o.order_time
LEFT JOIN unique_customers c ON c.customer_id = o.customer_id
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY u.change_seq DESC) = 1
