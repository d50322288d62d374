-- uses: unique_customers
WITH states AS (
    SELECT *, CASE WHEN operation IS DISTINCT FROM 'DELETE' THEN [full_name, email, phone, region, loyalty_tier] END
        AS held
    FROM (SELECT DISTINCT * FROM customer_updates UNION ALL BY NAME SELECT * FROM unique_customers)
), effective AS (
    SELECT * FROM states
    QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY customer_id ORDER BY change_seq NULLS FIRST)
)
SELECT customer_id, (count(held) OVER in_order)::INTEGER AS version_no, full_name, email, phone, region, loyalty_tier,
    change_seq AS start_seq, changed_at AS start_at, lead(changed_at) OVER in_order AS end_at
FROM effective
WINDOW in_order AS (PARTITION BY customer_id ORDER BY change_seq NULLS FIRST)
QUALIFY held IS NOT NULL
