-- uses: unique_customers
WITH newest AS (
    SELECT customer_id, full_name, email, phone, region, loyalty_tier FROM customer_updates
    WHERE operation <> 'DELETE'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) = 1
)
SELECT *, CASE WHEN customer_id IN (SELECT customer_id FROM unique_customers) THEN 'updated' ELSE 'inserted' END
    AS outcome
FROM newest
UNION ALL
SELECT *, NULL, 'kept' FROM unique_customers ANTI JOIN newest USING (customer_id)
