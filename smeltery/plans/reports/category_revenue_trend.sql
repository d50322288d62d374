-- uses: daily_category_revenue
SELECT d.category_name, d.order_date, d.revenue,
    sum(e.revenue) FILTER (d.order_date - e.order_date < 7) AS revenue_7d, sum(e.revenue) AS revenue_to_date,
    d.revenue - coalesce(sum(e.revenue) FILTER (d.order_date - e.order_date = 7), 0) AS week_change
FROM daily_category_revenue d
JOIN daily_category_revenue e ON e.category_name IS NOT DISTINCT FROM d.category_name AND e.order_date <= d.order_date
GROUP BY 1, 2, 3
