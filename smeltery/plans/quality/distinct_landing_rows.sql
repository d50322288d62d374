SELECT * EXCLUDE (landing_date), count(*) AS copies, min(landing_date) AS first_landed,
    max(landing_date) AS last_landed
FROM raw_order_items
GROUP BY ALL
