-- uses: silver_dates, silver_products, clean_order_items
WITH checks (rule_name, holds) AS (
    SELECT 'valid_week_of_year', list(week_of_year BETWEEN 1 AND 53) FROM silver_dates
    UNION ALL SELECT 'valid_quarter', list("quarter" BETWEEN 1 AND 4) FROM silver_dates
    UNION ALL SELECT 'positive_weight', list(weight_grams > 0) FROM silver_products
    UNION ALL SELECT 'positive_length', list(length_cm > 0) FROM silver_products
    UNION ALL SELECT 'valid_rating_count', list(rating_count >= 0) FROM silver_products
    UNION ALL SELECT 'positive_quantity', list(quantity > 0) FROM clean_order_items
    UNION ALL SELECT 'valid_discount', list(discount_pct BETWEEN 0 AND 1) FROM clean_order_items
)
SELECT rule_name, coalesce(len(holds), 0) AS checked_rows,
    coalesce(len(holds) - list_count(holds), 0) AS null_rows,
    coalesce(len([held FOR held IN holds IF NOT held]), 0) AS violations,
    violations / greatest(checked_rows, 1) AS violation_rate,
    CASE WHEN 5 * violations <= checked_rows THEN 'drop' ELSE 'warn' END AS decision,
    checked_rows - CASE WHEN decision = 'drop' THEN violations ELSE 0 END AS rows_kept
FROM checks
