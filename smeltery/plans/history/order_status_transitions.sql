WITH extracts AS (
    SELECT order_id, extract_date, lower(trim(status, ' ')) AS state FROM raw_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id, extract_date
        ORDER BY amount DESC NULLS LAST, order_time DESC NULLS LAST, status DESC NULLS LAST
    ) = 1
)
SELECT earlier.state AS from_status, later.state AS to_status, count(*) AS transitions,
    avg(later.extract_date - earlier.extract_date) AS mean_days,
    max(later.extract_date - earlier.extract_date)::INTEGER AS max_days
FROM extracts later
ASOF JOIN extracts earlier ON later.order_id = earlier.order_id AND later.extract_date > earlier.extract_date
GROUP BY 1, 2
HAVING count(*) FILTER (earlier.state IS DISTINCT FROM later.state) > 0
