WITH RECURSIVE contacts AS (
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact FROM raw_customers
    WHERE length(contact) >= 7
    UNION
    SELECT customer_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM raw_customers
    WHERE contains(email, '@')
), labelled (customer_id, cluster_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM raw_customers WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT customer_id, min(offered)
    FROM (SELECT contact, min(cluster_id) AS offered FROM labelled JOIN contacts USING (customer_id) GROUP BY 1)
    JOIN contacts USING (contact)
    JOIN recurring.labelled known USING (customer_id)
    WHERE offered < known.cluster_id
    GROUP BY 1
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labelled
