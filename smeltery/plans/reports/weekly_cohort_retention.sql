-- uses: purchases
WITH members AS (
    SELECT customer_id, date_trunc('week', min(order_date))::DATE AS cohort_week FROM purchases GROUP BY 1
), cohorts AS (
    SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY 1
)
SELECT cohort_week, ((order_date - cohort_week) // 7)::INTEGER AS weeks_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
    sum(line_total) AS revenue
FROM purchases JOIN members USING (customer_id) JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, cohort_size
