-- uses: gold_daily_category_revenue
SELECT * FROM gold_daily_category_revenue WHERE category_name <> 'Electronics'
