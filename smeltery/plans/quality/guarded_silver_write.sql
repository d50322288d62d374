-- uses: silver_dates, silver_products, clean_order_items, violation_rates
WITH offered (table_name, broken) AS (
    SELECT 'silver_dates', [
        if("quarter" NOT BETWEEN 1 AND 4, 'valid_quarter', NULL),
        if(week_of_year NOT BETWEEN 1 AND 53, 'valid_week_of_year', NULL)] FROM silver_dates
    UNION ALL SELECT 'silver_products', [
        if(length_cm <= 0, 'positive_length', NULL),
        if(weight_grams <= 0, 'positive_weight', NULL),
        if(rating_count < 0, 'valid_rating_count', NULL)] FROM silver_products
    UNION ALL SELECT 'clean_order_items', [
        if(quantity <= 0, 'positive_quantity', NULL),
        if(discount_pct NOT BETWEEN 0 AND 1, 'valid_discount', NULL)] FROM clean_order_items
), dropping AS (
    SELECT coalesce(list(rule_name), []) AS names FROM violation_rates WHERE decision = 'drop'
)
SELECT table_name, coalesce(array_to_string(broken, ','), '') AS broken_rules, count(*) AS offered_rows,
    count(*) FILTER (NOT list_has_any(broken, names)) AS stored_rows
FROM offered, dropping
GROUP BY ALL
