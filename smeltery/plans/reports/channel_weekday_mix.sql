-- uses: silver_order_items, silver_dates
SELECT category_name, day_name,
    coalesce(sum(line_total) FILTER (lower(trim(channel, ' ')) = 'app'), 0) AS app_revenue,
    coalesce(sum(line_total) FILTER (lower(trim(channel, ' ')) = 'web'), 0) AS web_revenue,
    sum(line_total) - app_revenue - web_revenue AS other_revenue,
    count(*) AS line_items, count(*) FILTER (discount_pct > 0) AS discounted_lines
FROM silver_order_items LEFT JOIN silver_dates USING (order_date)
GROUP BY 1, 2
