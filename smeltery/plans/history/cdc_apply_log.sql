-- uses: unique_customers
SELECT customer_id, full_name, email, phone, region, loyalty_tier, change_seq AS last_change_seq
FROM customer_updates
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) = 1 AND operation <> 'DELETE'
UNION ALL
SELECT *, NULL, NULL FROM unique_customers ANTI JOIN customer_updates USING (customer_id)
